-- All counterparties of the investigated wallets, ranked both ways.
SELECT address, counterparty, count(*) AS transfer_count, sum(units)::DOUBLE / 1e18 AS total_amount,
       row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, counterparty) AS count_rank,
       row_number() OVER (PARTITION BY address ORDER BY sum(units) DESC, counterparty)
           AS amount_rank
FROM transfer_legs JOIN investigated_wallets USING (address)
GROUP BY address, counterparty
