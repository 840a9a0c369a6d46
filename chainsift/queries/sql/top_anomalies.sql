SELECT model_name, place::INT AS anomaly_rank, address, recon_mse, z_population,
       coalesce(tag_labels, []) AS tag_labels, coalesce(is_exchange, false) AS is_exchange
FROM ranked_scores LEFT JOIN address_tags USING (address)
WHERE anomaly_z3 AND place <= 20
