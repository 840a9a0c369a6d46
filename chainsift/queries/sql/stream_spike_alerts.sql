SELECT src, tx_day, total_amount AS day_amount, count(*) OVER history AS history_days,
       avg(total_amount) OVER history AS history_mean,
       stddev_pop(total_amount) OVER history AS history_std
FROM stream_daily_amounts
WINDOW history AS (PARTITION BY src ORDER BY tx_day
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY min(total_amount) OVER history < max(total_amount) OVER history
    AND day_amount - history_mean > 3.000000000003 * history_std
