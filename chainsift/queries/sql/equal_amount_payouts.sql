SELECT src, tx_day, amount, count(DISTINCT dst) AS receiver_count, count(*) AS transfer_count,
       count(DISTINCT tx_hash) AS hash_count, min(ts) AS first_tx_time, max(ts) AS last_tx_time
FROM clean_transfers
WHERE amount > 0
GROUP BY src, tx_day, amount
HAVING receiver_count >= 2
