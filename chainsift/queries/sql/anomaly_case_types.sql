WITH funding AS (
    SELECT address, coalesce(sum(units) FILTER (NOT is_out), 0) AS received,
           coalesce(sum(units) FILTER (
               NOT is_out AND counterparty IN (SELECT exchange_address FROM deposit_wallets)
           ), 0) AS withdrawn
    FROM transfer_legs
    GROUP BY address
), bursts AS (
    SELECT address, count(*) AS days FROM burst_distributors GROUP BY address
)
SELECT address, recon_mse,
       CASE WHEN days > 0 THEN 'batch_sender'
            WHEN exchange_address IS NOT NULL THEN 'deposit_wallet'
            WHEN withdrawn + withdrawn > received THEN 'exchange_funded'
            ELSE 'other' END AS case_type,
       coalesce(days, 0) AS burst_days, exchange_address,
       coalesce(withdrawn::DOUBLE / nullif(received::DOUBLE, 0), 0) AS exchange_share
FROM funding JOIN anomaly_scores USING (address)
LEFT JOIN bursts USING (address) LEFT JOIN deposit_wallets USING (address)
WHERE model_name = 'gat_ae' AND anomaly_z2
