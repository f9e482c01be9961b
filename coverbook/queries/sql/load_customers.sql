-- uses: csv_records
SELECT id[1] AS customer_id, f[2] AS customer_name, f[3] AS state, f[4] AS industry
FROM newest_records WHERE feed = 'customers'
