, snap AS (
    SELECT f.d AS snap_date, m.terminal_id, m.terminal_city
    FROM terminal_feed m JOIN feed_dates f ON m.file_name = f.file_name
)
SELECT t.batch_date, s.terminal_city AS city, count(*) AS tx_count,
       count(DISTINCT t.card_num) AS cards, CAST(sum(t.amt) AS DECIMAL(20,2)) AS amount_total
FROM tx t LEFT JOIN snap s ON s.snap_date = t.batch_date AND s.terminal_id = t.terminal
GROUP BY t.batch_date, s.terminal_city
