-- uses: book
SELECT * FROM payments
