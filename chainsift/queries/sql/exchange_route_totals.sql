WITH stops AS (
    SELECT exchange_wallet, deposit_wallet, via_1 AS address, 1 AS hop, value_1 AS value,
           count(*) AS paths
    FROM exchange_paths GROUP BY ALL
    UNION ALL
    SELECT DISTINCT exchange_wallet, deposit_wallet, via_2, 3, value_3, 0 FROM exchange_paths
)
SELECT exchange_wallet, deposit_wallet, sum(paths)::BIGINT AS path_count,
       count(DISTINCT s.address) AS inner_wallets,
       count(DISTINCT s.address) FILTER (list_contains(i.tag_labels, 'swap')) AS swap_wallets,
       sum(value) FILTER (hop = 1) AS sent_amount, sum(value) FILTER (hop = 3) AS delivered_amount,
       coalesce(list_sort(list(DISTINCT i.owner_id)
           FILTER (hop = 1 AND i.owner_id IS NOT NULL)), [])
           AS sender_owner_ids,
       min(r.owner_id) AS receiver_owner_id
FROM stops s
JOIN identified_wallets i ON i.address = s.address
JOIN identified_wallets r ON r.address = deposit_wallet
GROUP BY exchange_wallet, deposit_wallet
