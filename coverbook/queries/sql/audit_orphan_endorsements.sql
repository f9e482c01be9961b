-- uses: book issues
SELECT * FROM issues WHERE table_name = 'trn_endorsements' AND reason LIKE 'missing parent %'
