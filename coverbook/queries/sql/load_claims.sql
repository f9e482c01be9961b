-- uses: csv_records
SELECT id[1] AS claim_id, id[2] AS policy_id, day[3] AS claim_date, large[4] AS claim_amount,
       f[5] AS claim_status
FROM newest_records WHERE feed = 'claims'
