SELECT account AS account_num, valid_to, client, create_dt, update_dt FROM account_extract
