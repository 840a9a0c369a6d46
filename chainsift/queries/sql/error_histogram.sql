WITH bins AS (
    SELECT model_name, CASE WHEN min(recon_mse) = max(recon_mse) THEN 0.5 ELSE 0 END AS padding,
           min(recon_mse) - padding AS low, max(recon_mse) + padding AS high,
           unnest(range(100))::INT AS bin_no
    FROM anomaly_scores
    GROUP BY model_name
)
SELECT b.model_name, bin_no, low + bin_no * (high - low) / 100 AS bin_low,
       low + (bin_no + 1) * (high - low) / 100 AS bin_high, count(address) AS wallet_count
FROM bins b
LEFT JOIN anomaly_scores s
    ON s.model_name = b.model_name
   AND bin_no = least(floor(100 * (recon_mse - low) / (high - low)), 99)
GROUP BY ALL
