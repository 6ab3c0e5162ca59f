SELECT d AS batch_date, bool_or(kind = 'transactions') AS has_transactions,
       bool_or(kind = 'blacklist') AS has_blacklist, bool_or(kind = 'terminals') AS has_terminals,
       bool_or(kind = 'transactions') AND bool_or(kind = 'blacklist') AND bool_or(kind = 'terminals')
           AS complete
FROM feed_dates WHERE d IS NOT NULL AND kind IS NOT NULL GROUP BY d
