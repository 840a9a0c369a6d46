-- The mean model's wallets beyond three deviations or, without any, its worst five.
SELECT address, recon_mse, place
FROM ranked_scores
WHERE model_name = 'sage_ae'
QUALIFY CASE WHEN bool_or(anomaly_z3) OVER () THEN anomaly_z3 ELSE place <= 5 END
