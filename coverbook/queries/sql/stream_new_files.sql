-- uses: csv_records
SELECT l.file_name, l.feed,
       count(r.line) - count(reason) AS accepted,
       count(reason) AS skipped,
       if(l.feed = 'customers', NULL, coalesce(
           sum(large[if(l.feed = 'policies', 6, 4)]) FILTER (reason IS NULL), 0
       ))::DECIMAL(18, 2) AS amount
FROM csv_lines AS l LEFT JOIN csv_records AS r USING (file_name, line_no)
GROUP BY l.file_name, l.feed
