SELECT address, tx_day,
       (row_number() OVER (PARTITION BY address ORDER BY sum(units) DESC, tx_day))::INT AS day_rank,
       count(*) AS transfer_count, sum(units)::DOUBLE / 1e18 AS total_amount,
       coalesce(total_amount / nullif(sum(total_amount) OVER (PARTITION BY address), 0), 0)
           AS amount_share
FROM transfer_legs JOIN investigated_wallets USING (address)
GROUP BY address, tx_day
QUALIFY day_rank <= 10
