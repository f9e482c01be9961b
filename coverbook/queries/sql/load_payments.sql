-- uses: csv_records
SELECT id[1] AS payment_id, id[2] AS policy_id, day[3] AS payment_date, small[4] AS payment_amount
FROM newest_records WHERE feed = 'payments'
