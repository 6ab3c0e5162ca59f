, per_key AS (SELECT file_name, terminal_id, count(*) AS n FROM terminal_feed GROUP BY ALL)
SELECT p.file_name, f.d AS batch_date, sum(n) AS row_count,
       coalesce(sum(n) FILTER (WHERE terminal_id IS NULL), 0) AS null_keys,
       count(*) FILTER (WHERE terminal_id IS NOT NULL AND n > 1) AS repeated_keys,
       coalesce(sum(n) FILTER (WHERE terminal_id IS NULL), 0) = 0
           AND count(*) FILTER (WHERE terminal_id IS NOT NULL AND n > 1) = 0 AS valid
FROM per_key p JOIN feed_dates f ON p.file_name = f.file_name
GROUP BY p.file_name, f.d
