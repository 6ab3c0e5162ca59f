SELECT batch_date, card_num, count(*) AS tx_count,
       count(*) FILTER (WHERE oper_result = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       CAST(sum(amt) AS DECIMAL(20,2)) AS amount_total, count(DISTINCT terminal) AS terminals
FROM tx WHERE card_num IS NOT NULL GROUP BY batch_date, card_num
