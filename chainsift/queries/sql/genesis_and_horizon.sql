SELECT 'G_genesis' AS label, src AS address, ts, tx_hash, amount FROM chain_order WHERE place = 1
UNION ALL
SELECT 'H_horizon', dst, ts, tx_hash, amount FROM chain_order QUALIFY place = max(place) OVER ()
