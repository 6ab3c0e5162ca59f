SELECT 'client_extract.client_id' AS "check", client_id AS key_value, count(*) AS occurrences
FROM client_extract WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1
UNION ALL
SELECT 'account_extract.account', account, count(*)
FROM account_extract WHERE account IS NOT NULL GROUP BY account HAVING count(*) > 1
UNION ALL
SELECT 'card_extract.card_num', card_num, count(*)
FROM card_extract WHERE card_num IS NOT NULL GROUP BY card_num HAVING count(*) > 1
UNION ALL
SELECT 'transaction_feed.transaction_id', transaction_id, count(*)
FROM transaction_feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'terminal_feed.terminal_id@' || file_name, terminal_id, count(*)
FROM terminal_feed WHERE terminal_id IS NOT NULL GROUP BY file_name, terminal_id HAVING count(*) > 1
