, counts AS (SELECT card_num, count(*) AS tx_count FROM transaction_feed
             WHERE card_num IS NOT NULL GROUP BY card_num)
SELECT card_num, tx_count,
       CAST(tx_count AS DOUBLE) / (SELECT count(*) FROM transaction_feed WHERE card_num IS NOT NULL) AS share,
       CAST(row_number() OVER (ORDER BY tx_count DESC, card_num ASC) AS INTEGER) AS rank_no
FROM counts ORDER BY tx_count DESC, card_num ASC LIMIT 20
