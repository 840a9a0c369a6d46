SELECT address, tx_hash,
       (row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, tx_hash))::INT AS hash_rank,
       count(*) AS transfer_count, sum(units)::DOUBLE / 1e18 AS total_amount,
       count(*) > 1 AS is_multisend,
       (sum((count(*) > 1)::INT) OVER (PARTITION BY address))::BIGINT AS multisend_hashes
FROM transfer_legs JOIN investigated_wallets USING (address)
WHERE tx_hash IS NOT NULL
GROUP BY address, tx_hash
QUALIFY hash_rank <= 10
