SELECT file_name, trans_id, trans_date, batch_date,
       CAST(epoch(CAST(batch_date AS TIMESTAMP)) - epoch(trans_date) AS BIGINT) AS late_seconds
FROM tx WHERE trans_date IS NOT NULL AND trans_date < CAST(batch_date AS TIMESTAMP)
