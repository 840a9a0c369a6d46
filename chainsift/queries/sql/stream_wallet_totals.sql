SELECT address,
       count(*) FILTER (NOT is_out) AS total_in_tx_count,
       count(*) FILTER (is_out) AS total_out_tx_count,
       coalesce(sum(units) FILTER (NOT is_out), 0)::DOUBLE / 1e18 AS total_in_amount,
       coalesce(sum(units) FILTER (is_out), 0)::DOUBLE / 1e18 AS total_out_amount,
       coalesce(sum(gas_used) FILTER (NOT is_out), 0)::BIGINT AS total_in_gas_used,
       coalesce(sum(gas_used) FILTER (is_out), 0)::BIGINT AS total_out_gas_used,
       min(ts) AS first_tx_time, max(ts) AS last_tx_time
FROM transfer_legs
GROUP BY address
