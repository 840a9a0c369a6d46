SELECT risky_wallet, deposit_wallet, count(*) AS path_count, min(hops) AS min_hops, recon_mse,
       owner_id
FROM risky_deposit_paths
JOIN anomaly_scores s ON s.address = risky_wallet AND model_name = 'gat_ae'
LEFT JOIN address_owners o ON o.address = deposit_wallet
GROUP BY ALL
