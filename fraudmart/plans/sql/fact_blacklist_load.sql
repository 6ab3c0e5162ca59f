SELECT passport_num, entry_dt, params.d AS batch_date FROM day_bl, params
