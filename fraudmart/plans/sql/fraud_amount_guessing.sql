, seq AS (
    SELECT t.*,
           lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2,
           lag(oper_result, 3) OVER w AS r3, lag(trans_date, 3) OVER w AS t3
    FROM day_tx t
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date ASC NULLS FIRST, trans_id ASC NULLS FIRST)
)
SELECT s.trans_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'sum' AS event_type, CAST(params.d AS TIMESTAMP) + INTERVAL 86399 SECOND AS report_dt
FROM seq s LEFT JOIN owners o ON s.card_num = o.card_num, params
WHERE s.oper_result = 'SUCCESS' AND s.r1 = 'REJECT' AND s.r2 = 'REJECT' AND s.r3 = 'REJECT'
  AND s.trans_date IS NOT NULL AND s.t3 IS NOT NULL
  AND epoch(s.trans_date) - epoch(s.t3) < 1200
