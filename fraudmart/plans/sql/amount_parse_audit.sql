SELECT f.file_name, f.transaction_id, f.amount
FROM transaction_feed f
WHERE f.amount IS NULL
   OR NOT regexp_full_match(replace(f.amount, ',', '.'), ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
   OR TRY_CAST(replace(f.amount, ',', '.') AS DECIMAL(10,2)) IS NULL
