-- uses: book issues
SELECT * FROM issues WHERE table_name = 'trn_payments' AND reason LIKE 'missing parent %'
