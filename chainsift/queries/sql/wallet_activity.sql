SELECT address, count(DISTINCT tx_day) AS active_days, min(ts) AS first_tx_time,
       max(ts) AS last_tx_time, (max(tx_day) - min(tx_day) + 1)::BIGINT AS lifetime_days,
       count(*) / active_days AS tx_per_day,
       sum(units)::DOUBLE / 1e18 / active_days AS amount_per_day,
       count(*) FILTER (is_out) / active_days AS out_tx_per_day,
       coalesce(sum(units) FILTER (is_out), 0)::DOUBLE / 1e18 / active_days AS out_amount_per_day,
       active_days / count(*) AS period_days,
       CASE WHEN min(amount) = max(amount) THEN 0
            ELSE stddev_pop(amount::DOUBLE) / avg(amount::DOUBLE) END AS volatility
FROM transfer_legs
GROUP BY address
