SELECT card_num, account AS account_num, create_dt, update_dt FROM card_extract
