-- Shared prefix of the reference queries (DuckDB dialect).  It types the feeds the
-- way the loaders do and picks the default batch date: the latest date whose
-- transaction, blacklist and terminal files all exist.  Query files continue
-- this WITH list (starting with a comma) or start their final SELECT.
WITH feed_files AS (
    SELECT file_name FROM transaction_feed
    UNION SELECT file_name FROM blacklist_feed
    UNION SELECT file_name FROM terminal_feed
), feed_dates AS (
    SELECT file_name,
           CAST(try_strptime(NULLIF(regexp_extract(file_name, '_([0-9]{8})[.][^._/]*$', 1), ''),
                             '%d%m%Y') AS DATE) AS d,
           CASE WHEN starts_with(file_name, 'transactions_') THEN 'transactions'
                WHEN starts_with(file_name, 'passport_blacklist_') THEN 'blacklist'
                WHEN starts_with(file_name, 'terminals_') THEN 'terminals' END AS kind
    FROM feed_files
), params AS (
    SELECT max(d) AS d FROM (
        SELECT d FROM feed_dates WHERE d IS NOT NULL AND kind IS NOT NULL
        GROUP BY d HAVING count(DISTINCT kind) = 3)
), tx AS (
    SELECT transaction_id AS trans_id,
           CASE WHEN regexp_full_match(transaction_date,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS trans_date,
           CASE WHEN regexp_full_match(replace(amount, ',', '.'), ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(10,2)) END AS amt,
           card_num, oper_type, oper_result, terminal, file_name,
           CAST(try_strptime(NULLIF(regexp_extract(file_name, '_([0-9]{8})[.][^._/]*$', 1), ''),
                             '%d%m%Y') AS DATE) AS batch_date
    FROM transaction_feed
), day_tx AS (
    SELECT tx.* FROM tx, params
    WHERE tx.file_name = 'transactions_' || strftime(params.d, '%d%m%Y') || '.txt'
), day_bl AS (
    SELECT b.passport AS passport_num, b.date AS entry_dt FROM blacklist_feed b, params
    WHERE b.file_name = 'passport_blacklist_' || strftime(params.d, '%d%m%Y') || '.xlsx'
), owners AS (
    SELECT c.card_num, a.account AS account_num, cl.client_id, cl.passport_num,
           cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
    FROM card_extract c
    LEFT JOIN account_extract a ON c.account = a.account
    LEFT JOIN client_extract cl ON a.client = cl.client_id
)
