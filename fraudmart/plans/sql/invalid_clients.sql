SELECT cl.client_id, cl.passport_num, cl.passport_valid_to,
       coalesce(cl.passport_valid_to < params.d, false) AS expired,
       cl.passport_num IN (SELECT passport_num FROM day_bl WHERE passport_num IS NOT NULL) AS blacklisted,
       cl.passport_valid_to IS NOT NULL AS dated
FROM client_extract cl, params
WHERE coalesce(cl.passport_valid_to < params.d, false)
   OR cl.passport_num IN (SELECT passport_num FROM day_bl WHERE passport_num IS NOT NULL)
