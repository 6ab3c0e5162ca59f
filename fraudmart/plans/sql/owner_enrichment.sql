SELECT t.trans_id, t.trans_date, t.card_num, c.account AS account_num, cl.client_id,
       cl.passport_num, cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio,
       cl.phone
FROM day_tx t
LEFT JOIN card_extract c ON t.card_num = c.card_num
LEFT JOIN account_extract a ON c.account = a.account
LEFT JOIN client_extract cl ON a.client = cl.client_id
