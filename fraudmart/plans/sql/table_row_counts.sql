SELECT 'client_extract' AS table_name, count(*) AS row_count FROM client_extract
UNION ALL SELECT 'account_extract', count(*) FROM account_extract
UNION ALL SELECT 'card_extract', count(*) FROM card_extract
UNION ALL SELECT 'transaction_feed', count(*) FROM transaction_feed
UNION ALL SELECT 'blacklist_feed', count(*) FROM blacklist_feed
UNION ALL SELECT 'terminal_feed', count(*) FROM terminal_feed
