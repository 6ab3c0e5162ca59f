SELECT f.file_name, f.transaction_id, f.transaction_date
FROM transaction_feed f
WHERE f.transaction_date IS NULL
   OR NOT regexp_full_match(f.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(f.transaction_date, '%Y-%m-%d %H:%M:%S') IS NULL
