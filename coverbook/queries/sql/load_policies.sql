-- uses: csv_records
SELECT id[1] AS policy_id, id[2] AS customer_id, f[3] AS policy_type, day[4] AS effective_date,
       day[5] AS expiration_date, small[6] AS premium
FROM newest_records WHERE feed = 'policies'
