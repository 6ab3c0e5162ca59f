, invalid AS (
    SELECT cl.*, cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio
    FROM client_extract cl, params
    WHERE (cl.passport_valid_to < params.d
           OR cl.passport_num IN (SELECT passport_num FROM day_bl WHERE passport_num IS NOT NULL))
      AND cl.passport_valid_to IS NOT NULL
), hits AS (
    SELECT t.trans_date, i.passport_num, i.fio, i.phone
    FROM day_tx t
    JOIN card_extract c ON t.card_num = c.card_num
    JOIN account_extract a ON c.account = a.account
    JOIN invalid i ON a.client = i.client_id
    WHERE t.trans_date IS NOT NULL
), firsts AS (SELECT passport_num, min(trans_date) AS f FROM hits GROUP BY passport_num)
SELECT h.trans_date AS event_dt, h.passport_num AS passport, h.fio, h.phone,
       'passport' AS event_type, CAST(params.d AS TIMESTAMP) + INTERVAL 86399 SECOND AS report_dt
FROM hits h JOIN firsts f ON h.passport_num = f.passport_num AND h.trans_date = f.f, params
