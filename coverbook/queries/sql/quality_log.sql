-- uses: book issues
SELECT * FROM issues
