, once AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (
            PARTITION BY trans_id
            ORDER BY batch_date ASC NULLS FIRST, trans_date ASC NULLS FIRST, amt ASC NULLS FIRST, card_num ASC NULLS FIRST,
                     oper_type ASC NULLS FIRST, oper_result ASC NULLS FIRST, terminal ASC NULLS FIRST) AS rn
        FROM tx t)
    WHERE rn = 1 AND card_num IS NOT NULL AND trans_date IS NOT NULL
)
, followed AS (
    SELECT terminal, card_num, trans_date, lag(card_num) OVER w AS other, lag(trans_date) OVER w AS earlier
    FROM once WHERE terminal IS NOT NULL WINDOW w AS (PARTITION BY terminal ORDER BY trans_date, trans_id)
), pairs AS (
    SELECT least(card_num, other) AS card_a, greatest(card_num, other) AS card_b, count(DISTINCT terminal) AS terminals,
           count(*) AS meetings, min(trans_date) AS first_time, max(trans_date) AS last_time
    FROM followed WHERE other <> card_num AND epoch(trans_date) - epoch(earlier) < 300
    GROUP BY ALL HAVING count(DISTINCT terminal) >= 3
)
SELECT p.*, coalesce(a.account = b.account, false) AS same_account
FROM pairs p LEFT JOIN card_extract a ON a.card_num = p.card_a LEFT JOIN card_extract b ON b.card_num = p.card_b
