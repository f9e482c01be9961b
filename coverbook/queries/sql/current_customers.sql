-- uses: book
SELECT * FROM customers
