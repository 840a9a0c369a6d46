SELECT src, dst, sum(units)::DOUBLE / 1e18 AS total_amount, count(*) AS tx_count,
       min(ts) AS first_tx_time
FROM exact_transfers
GROUP BY src, dst
