-- Every score with its rank within its model.
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY recon_mse DESC, address) AS place
FROM anomaly_scores
