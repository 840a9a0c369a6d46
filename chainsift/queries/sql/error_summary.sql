WITH scores AS (
    SELECT *, quantile_cont(recon_mse, 0.99) OVER (PARTITION BY model_name) AS cut
    FROM anomaly_scores
)
SELECT model_name, count(*) AS scored_count, avg(recon_mse) AS mean_mse,
       stddev_pop(recon_mse) AS std_mse, max(recon_mse) AS max_mse,
       count(*) FILTER (anomaly_z2) AS z2_count, count(*) FILTER (anomaly_z3) AS z3_count,
       sum(is_anomaly_top5pct)::BIGINT AS top5_count,
       count(*) FILTER (recon_mse > cut) AS top1_count, z2_count / scored_count AS z2_share
FROM scores
GROUP BY model_name
