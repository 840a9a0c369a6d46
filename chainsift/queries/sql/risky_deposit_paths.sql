WITH RECURSIVE trails(wallets, min_value) AS (
    SELECT [src, dst], net_value
    FROM netted_edges JOIN anomaly_scores ON address = src
    WHERE model_name = 'gat_ae' AND anomaly_z2
    UNION ALL
    SELECT list_append(wallets, dst), least(min_value, net_value)
    FROM trails JOIN netted_edges ON src = wallets[-1]
    WHERE len(wallets) <= 3 AND NOT list_contains(wallets, dst)
      AND src NOT IN (SELECT exchange_address FROM deposit_wallets)
)
SELECT array_to_string(wallets, '>') AS path, wallets[1] AS risky_wallet,
       wallets[-1] AS deposit_wallet, (len(wallets) - 1)::INT AS hops, min_value
FROM trails
WHERE wallets[-1] IN (SELECT address FROM deposit_wallets)
