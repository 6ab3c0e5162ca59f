SELECT 'account_extract.client' AS relation, client AS key_value, count(*) AS child_rows
FROM account_extract WHERE client IS NOT NULL
  AND client NOT IN (SELECT client_id FROM client_extract WHERE client_id IS NOT NULL)
GROUP BY client
UNION ALL
SELECT 'card_extract.account', account, count(*)
FROM card_extract WHERE account IS NOT NULL
  AND account NOT IN (SELECT account FROM account_extract WHERE account IS NOT NULL)
GROUP BY account
UNION ALL
SELECT 'transaction_feed.card_num', card_num, count(*)
FROM transaction_feed WHERE card_num IS NOT NULL
  AND card_num NOT IN (SELECT card_num FROM card_extract WHERE card_num IS NOT NULL)
GROUP BY card_num
UNION ALL
SELECT 'transaction_feed.terminal', terminal, count(*)
FROM transaction_feed WHERE terminal IS NOT NULL
  AND terminal NOT IN (SELECT terminal_id FROM terminal_feed WHERE terminal_id IS NOT NULL)
GROUP BY terminal
