, per_second AS (
    SELECT card_num, trans_date, count(*) AS n,
           count(*) FILTER (WHERE oper_result = 'REJECT') AS rej
    FROM tx WHERE card_num IS NOT NULL AND trans_date IS NOT NULL GROUP BY card_num, trans_date
), marked AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch(trans_date) - epoch(prev) >= 1800 THEN 1 ELSE 0 END)
               OVER (PARTITION BY card_num ORDER BY trans_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM (SELECT *, lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) AS prev
          FROM per_second)
)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end,
       sum(n) AS tx_count, sum(rej) AS rejects
FROM marked GROUP BY card_num, session
