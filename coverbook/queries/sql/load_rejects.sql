-- uses: csv_records
SELECT file_name, line_no, feed, reason, line FROM csv_records WHERE reason IS NOT NULL
