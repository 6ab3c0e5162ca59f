, seq AS (
    SELECT t.*, lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2,
           lag(oper_result, 3) OVER w AS r3, lag(trans_date, 3) OVER w AS t3
    FROM tx t WHERE card_num IS NOT NULL
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date ASC NULLS FIRST, trans_id ASC NULLS FIRST)
), hit AS (
    SELECT card_num, min(trans_date) AS hit_dt FROM seq
    WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
      AND epoch(trans_date) - epoch(t3) < 1200
    GROUP BY card_num
), uses AS (
    SELECT t.terminal, t.card_num, h.hit_dt, epoch(h.hit_dt) - epoch(t.trans_date) >= 1200 AS early
    FROM tx t LEFT JOIN hit h USING (card_num)
    WHERE card_num IS NOT NULL AND t.terminal IS NOT NULL AND t.trans_date IS NOT NULL
), totals AS (
    SELECT count(DISTINCT card_num) AS n, count(DISTINCT card_num) FILTER (WHERE hit_dt IS NOT NULL) AS h FROM uses
)
SELECT terminal, count(DISTINCT card_num) FILTER (WHERE early) AS hit_cards, count(DISTINCT card_num) AS cards,
       (count(DISTINCT card_num) FILTER (WHERE early) / count(DISTINCT card_num)) / any_value(h / n) AS lift
FROM uses, totals GROUP BY terminal HAVING count(*) FILTER (WHERE early) > 0
