-- uses: book
SELECT * FROM claims
