SELECT b.passport_num AS passport, min(b.entry_dt) AS first_listed, count(*) AS listed_rows,
       (SELECT count(*) FROM client_extract cl WHERE cl.passport_num = b.passport_num) AS clients
FROM day_bl b GROUP BY b.passport_num
