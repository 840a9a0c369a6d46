WITH owned AS (SELECT address, owner_id FROM identified_wallets WHERE owner_id IS NOT NULL)
SELECT owner_id,
       (SELECT count(*) FROM owned w WHERE w.owner_id = o.owner_id) AS wallet_count,
       (
           SELECT count(*) FROM owned w JOIN anomaly_scores USING (address)
           WHERE w.owner_id = o.owner_id AND model_name = 'gat_ae' AND anomaly_z2
       ) AS anomalous_wallets,
       (
           SELECT count(DISTINCT risky_wallet)
           FROM risky_deposit_paths JOIN owned w ON w.address = deposit_wallet
           WHERE w.owner_id = o.owner_id
       ) AS risky_sources,
       (
           SELECT coalesce(sum(difference), 0) FROM reconcile_deposits r
           WHERE r.owner_id = o.owner_id AND difference > 0
       ) AS undeclared_amount,
       (
           SELECT count(DISTINCT p.owner_id)
           FROM exchange_paths
           JOIN owned w ON w.address = deposit_wallet
           JOIN owned p ON p.address = via_1
           WHERE w.owner_id = o.owner_id AND p.owner_id <> o.owner_id
       ) AS paying_owners
FROM (SELECT owner_id FROM owned UNION SELECT owner_id FROM reconcile_deposits) o
WHERE owner_id IS NOT NULL
