SELECT a.account AS account_num, a.valid_to, a.client, count(*) AS tx_count,
       count(*) FILTER (WHERE t.oper_result = 'SUCCESS') AS successes,
       count(DISTINCT t.card_num) AS cards_used, min(t.trans_date) AS first_time
FROM day_tx t
JOIN card_extract c ON t.card_num = c.card_num
JOIN account_extract a ON c.account = a.account, params
WHERE a.valid_to < params.d
GROUP BY a.account, a.valid_to, a.client
