WITH marks AS (
    SELECT address, 'A_silkroad' AS label FROM large_flow_wallets
    UNION SELECT address, 'B_pocket' FROM flow_shape_labels WHERE is_pocket
    UNION SELECT address, 'C_bottleneck' FROM flow_shape_labels WHERE is_bottleneck
    UNION SELECT address, 'D_receiver' FROM flow_shape_labels WHERE is_receiver
    UNION SELECT address, 'E_passthrough' FROM flow_shape_labels WHERE is_passthrough
    UNION SELECT address, 'F_supernode' FROM supernode_leaves WHERE is_supernode
    UNION SELECT address, label FROM genesis_and_horizon
    UNION SELECT address, 'I_identifier' FROM deposit_wallets
    UNION SELECT exchange_address, 'X_exchange' FROM deposit_wallets
)
SELECT address, coalesce(list(label ORDER BY label) FILTER (label IS NOT NULL), []) AS labels,
       count(label)::INT AS label_count
FROM wallet_index LEFT JOIN marks USING (address)
GROUP BY address
