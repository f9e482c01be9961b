-- uses: book
SELECT * FROM endorsements
