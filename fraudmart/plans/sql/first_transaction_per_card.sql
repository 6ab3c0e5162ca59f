, firsts AS (
    SELECT card_num, min(trans_date) AS first_time FROM day_tx
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL GROUP BY card_num
)
SELECT f.card_num, f.first_time, count(*) AS rows_at_first
FROM firsts f JOIN day_tx t ON t.card_num = f.card_num AND t.trans_date = f.first_time
GROUP BY f.card_num, f.first_time
