SELECT src, tx_day, count(*) AS transfer_count, sum(units)::DOUBLE / 1e18 AS total_amount,
       max(amount) AS max_amount
FROM exact_transfers
GROUP BY src, tx_day
