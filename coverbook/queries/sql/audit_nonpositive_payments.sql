-- uses: book issues
SELECT * FROM issues WHERE reason = 'negative or zero value'
