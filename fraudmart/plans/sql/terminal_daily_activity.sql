SELECT batch_date, terminal, count(*) AS tx_count, count(DISTINCT card_num) AS cards,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       CAST(sum(amt) AS DECIMAL(20,2)) AS amount_total
FROM tx WHERE terminal IS NOT NULL GROUP BY batch_date, terminal
