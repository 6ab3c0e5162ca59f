, acc AS (
    SELECT a.client, count(*) AS accounts,
           sum((SELECT count(*) FROM card_extract c WHERE c.account = a.account)) AS cards,
           count(*) FILTER (WHERE a.valid_to < params.d) AS expired_accounts
    FROM account_extract a, params GROUP BY a.client
)
SELECT cl.client_id, coalesce(acc.accounts, 0) AS accounts, coalesce(acc.cards, 0) AS cards,
       coalesce(acc.expired_accounts, 0) AS expired_accounts,
       coalesce(cl.passport_valid_to < params.d, false) AS passport_expired,
       coalesce(cl.passport_num IN (SELECT passport_num FROM day_bl WHERE passport_num IS NOT NULL), false) AS blacklisted
FROM client_extract cl LEFT JOIN acc ON acc.client = cl.client_id, params
