-- uses: book issues start_of_year old_book old_issues
SELECT * FROM old_issues WHERE table_name <> 'trn_claims'
UNION ALL
SELECT * FROM issues WHERE table_name = 'trn_claims'
