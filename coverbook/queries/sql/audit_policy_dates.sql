-- uses: book issues
SELECT * FROM issues WHERE reason = 'expiration_date before effective_date'
