-- uses: book issues start_of_year old_book old_issues
SELECT * FROM issues ANTI JOIN old_issues USING (table_name, table_id, reason)
