WITH days AS (
    SELECT address, count(*) AS transfers, sum(units)::DOUBLE / 1e18 AS moved, sum(gas_limit) AS gas
    FROM transfer_legs
    GROUP BY address, tx_day
), flagged AS (
    SELECT address,
           transfers > avg(transfers) OVER () + 3 * stddev_pop(transfers) OVER () AS many,
           moved > avg(moved) OVER () + 3 * stddev_pop(moved) OVER () AS large,
           gas > avg(gas) OVER () + 3 * stddev_pop(gas) OVER () AS costly
    FROM days
)
SELECT address, count(*) AS active_days, count(*) FILTER (many) AS count_outlier_days,
       count(*) FILTER (large) AS amount_outlier_days, count(*) FILTER (costly) AS gas_outlier_days
FROM flagged
GROUP BY address
