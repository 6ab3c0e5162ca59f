, hits AS (
    SELECT t.trans_date, cl.passport_num,
           cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio, cl.phone
    FROM day_tx t
    JOIN card_extract c ON t.card_num = c.card_num
    JOIN account_extract a ON c.account = a.account
    JOIN client_extract cl ON a.client = cl.client_id, params
    WHERE a.valid_to < params.d AND t.trans_date IS NOT NULL AND cl.passport_num IS NOT NULL
), firsts AS (SELECT passport_num, min(trans_date) AS f FROM hits GROUP BY passport_num)
SELECT h.trans_date AS event_dt, h.passport_num AS passport, h.fio, h.phone,
       'account' AS event_type, CAST(params.d AS TIMESTAMP) + INTERVAL 86399 SECOND AS report_dt
FROM hits h JOIN firsts f ON h.passport_num = f.passport_num AND h.trans_date = f.f, params
