SELECT a.account AS account_num, a.valid_to, a.client
FROM account_extract a, params WHERE a.valid_to < params.d
