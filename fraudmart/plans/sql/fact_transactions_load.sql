SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal,
       params.d AS batch_date
FROM day_tx, params
