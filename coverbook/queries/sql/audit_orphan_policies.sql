-- uses: book issues
SELECT * FROM issues WHERE table_name = 'trn_policies' AND reason LIKE 'missing parent %'
