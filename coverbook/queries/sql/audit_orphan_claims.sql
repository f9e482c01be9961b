-- uses: book issues
SELECT * FROM issues WHERE table_name = 'trn_claims' AND reason LIKE 'missing parent %'
