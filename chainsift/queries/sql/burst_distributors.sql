SELECT address, tx_day, count(*) FILTER (NOT is_out) AS in_count,
       count(*) FILTER (is_out) AS out_count,
       (sum(units) FILTER (NOT is_out))::DOUBLE / 1e18 AS in_amount,
       (sum(units) FILTER (is_out))::DOUBLE / 1e18 AS out_amount,
       count(DISTINCT counterparty) FILTER (is_out) AS receiver_count,
       out_amount / in_amount AS pass_ratio, avg(gas_limit) FILTER (is_out) AS avg_out_gas_limit
FROM transfer_legs
GROUP BY address, tx_day
HAVING in_count > 0 AND receiver_count > 10
   AND sum(units) FILTER (is_out) * in_count < sum(units) FILTER (NOT is_out) * out_count
