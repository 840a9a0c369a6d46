SELECT address,
       CASE WHEN a.is_anomaly_top5pct = 1 AND b.is_anomaly_top5pct = 1 THEN 'both'
            WHEN a.is_anomaly_top5pct = 1 THEN 'only_a' ELSE 'only_b' END AS membership,
       a.recon_mse AS mse_a, b.recon_mse AS mse_b
FROM (SELECT * FROM anomaly_scores WHERE model_name = 'gat_ae') a
FULL JOIN (SELECT * FROM anomaly_scores WHERE model_name = 'sage_ae') b USING (address)
WHERE a.is_anomaly_top5pct = 1 OR b.is_anomaly_top5pct = 1
