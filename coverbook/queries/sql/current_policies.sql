-- uses: book
SELECT * FROM policies
