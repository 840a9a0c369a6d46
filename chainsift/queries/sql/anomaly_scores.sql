WITH errors AS (
    SELECT model_name, lower(trim(address, ' ')) AS address, max(recon_mse) AS recon_mse
    FROM model_errors
    WHERE trim(address, ' ') <> '' AND isfinite(recon_mse)
    GROUP BY ALL
), scored AS (
    SELECT *,
           CASE WHEN min(recon_mse) OVER model = max(recon_mse) OVER model THEN 0
                ELSE (recon_mse - avg(recon_mse) OVER model) / stddev_samp(recon_mse) OVER model
                END AS z_score,
           CASE WHEN min(recon_mse) OVER model = max(recon_mse) OVER model THEN 0
                ELSE (recon_mse - avg(recon_mse) OVER model) / stddev_pop(recon_mse) OVER model
                END AS z_population,
           (recon_mse > quantile_cont(recon_mse, 0.95) OVER model)::INT AS is_anomaly_top5pct
    FROM errors
    WINDOW model AS (PARTITION BY model_name)
)
SELECT *, z_population > 2 AS anomaly_z2, z_population > 3 AS anomaly_z3 FROM scored
