WITH stops AS (
    SELECT unnest([exchange_wallet, via_1, via_2, deposit_wallet]) AS address,
           unnest(['exchange_wallet', 'via_1', 'via_2', 'deposit_wallet']) AS place
    FROM exchange_paths
)
SELECT address, place, count(*) AS path_count, labels, tag_labels, owner_id
FROM stops JOIN pattern_labels USING (address) JOIN identified_wallets USING (address)
GROUP BY ALL
