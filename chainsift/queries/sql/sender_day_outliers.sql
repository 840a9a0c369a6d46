WITH days AS (
    SELECT src, total_amount, avg(total_amount) OVER sender AS mean,
           stddev_pop(total_amount) OVER sender AS deviation
    FROM stream_daily_amounts
    WINDOW sender AS (PARTITION BY src)
)
SELECT src AS address, count(*) AS send_days, min(mean) AS mean_amount,
       min(deviation) AS std_amount,
       count(*) FILTER (deviation > 0 AND abs(total_amount - mean) > 3.000000000003 * deviation)
           AS outlier_days,
       outlier_days > 0 AS day_value_outlier
FROM days
GROUP BY src
