SELECT w.address,
       CASE WHEN v.address IS NULL THEN 'missing'
            WHEN len(v.embedding) = 64
             AND len(list_filter(v.embedding, lambda x: isfinite(x))) = 64 THEN 'ok'
            ELSE 'bad' END AS status,
       CASE WHEN status = 'ok' THEN v.embedding ELSE repeat([0::FLOAT], 64) END AS embedding
FROM wallet_index w LEFT JOIN wallet_vectors v ON v.address = w.address
