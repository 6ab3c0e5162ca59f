, lists AS (
    SELECT DISTINCT f.d AS batch_date, b.passport
    FROM blacklist_feed b JOIN feed_dates f ON b.file_name = f.file_name
    WHERE f.d IS NOT NULL AND b.passport IS NOT NULL
), days AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS prev_date
    FROM (SELECT DISTINCT batch_date FROM lists)
)
SELECT d.batch_date, l.passport, 'added' AS change
FROM days d JOIN lists l ON l.batch_date = d.batch_date
WHERE d.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lists p WHERE p.batch_date = d.prev_date AND p.passport = l.passport)
UNION ALL
SELECT d.batch_date, p.passport, 'dropped' AS change
FROM days d JOIN lists p ON p.batch_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM lists l WHERE l.batch_date = d.batch_date AND l.passport = p.passport)
