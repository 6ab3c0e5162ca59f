, seq AS (
    SELECT card_num, trans_date, oper_result,
           row_number() OVER w AS pos,
           sum(CASE WHEN oper_result = 'REJECT' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rej,
           lead(oper_result) OVER w AS next_result
    FROM day_tx
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date ASC NULLS FIRST, trans_id ASC NULLS FIRST)
), runs AS (
    SELECT card_num, pos - rej AS grp, arg_min(trans_date, pos) AS first_time,
           arg_max(trans_date, pos) AS last_time, count(*) AS rejects,
           arg_max(next_result, pos) AS after
    FROM seq WHERE oper_result = 'REJECT' GROUP BY card_num, pos - rej
)
SELECT card_num, first_time, last_time, rejects, coalesce(after = 'SUCCESS', false) AS ended_by_success
FROM runs WHERE rejects >= 3
