SELECT address,
       CASE WHEN recon_mse IS NOT NULL
            THEN row_number() OVER (ORDER BY recon_mse DESC NULLS LAST, address) END AS risk_rank,
       recon_mse, coalesce(anomaly_z2, false) AS is_anomaly, total_in_amount, total_out_amount,
       in_neighbor_count, out_neighbor_count, labels, owner_id
FROM wallet_flows JOIN wallet_neighbours USING (address) JOIN pattern_labels USING (address)
LEFT JOIN (SELECT * FROM anomaly_scores WHERE model_name = 'gat_ae') USING (address)
LEFT JOIN address_owners USING (address)
