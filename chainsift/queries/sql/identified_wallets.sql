SELECT address, coalesce(tag_labels, []) AS tag_labels, coalesce(is_exchange, false) AS is_exchange,
       owner_id, owner_name, source_kind, coalesce(owner_count, 0) AS owner_count
FROM wallet_index LEFT JOIN address_tags USING (address) LEFT JOIN address_owners USING (address)
