, ranked AS (
    SELECT t.*, row_number() OVER (
        PARTITION BY trans_id
        ORDER BY batch_date ASC NULLS FIRST, trans_date ASC NULLS FIRST, amt ASC NULLS FIRST,
                 card_num ASC NULLS FIRST, oper_type ASC NULLS FIRST,
                 oper_result ASC NULLS FIRST, terminal ASC NULLS FIRST) AS rn
    FROM tx t
), stats AS (
    SELECT transaction_id, count(*) AS copies,
           count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) > 1
               AS conflicting
    FROM transaction_feed GROUP BY transaction_id
)
SELECT r.trans_id, r.trans_date, r.amt, r.card_num, r.oper_type, r.oper_result, r.terminal,
       r.batch_date AS first_batch_date, s.copies, s.conflicting
FROM ranked r JOIN stats s ON r.trans_id = s.transaction_id WHERE r.rn = 1
