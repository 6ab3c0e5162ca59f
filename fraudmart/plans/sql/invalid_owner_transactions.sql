, invalid AS (
    SELECT cl.*, cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio
    FROM client_extract cl, params
    WHERE (cl.passport_valid_to < params.d
           OR cl.passport_num IN (SELECT passport_num FROM day_bl WHERE passport_num IS NOT NULL))
      AND cl.passport_valid_to IS NOT NULL
)
SELECT t.trans_id, t.trans_date, t.card_num, i.passport_num AS passport, i.fio, i.phone,
       t.oper_result
FROM day_tx t
JOIN card_extract c ON t.card_num = c.card_num
JOIN account_extract a ON c.account = a.account
JOIN invalid i ON a.client = i.client_id
