-- One row per tagged address.
WITH tags AS (
    SELECT lower(trim(address, ' ')) AS address, lower(trim(tag_label, ' ')) AS label, is_exchange
    FROM wallet_tags
)
SELECT address, coalesce(list_sort(list(DISTINCT label) FILTER (label <> '')), []) AS tag_labels,
       coalesce(bool_or(is_exchange), false) AS is_exchange
FROM tags
GROUP BY address
