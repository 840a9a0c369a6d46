-- The latest owner record of each address.
WITH records AS (
    SELECT * REPLACE (lower(trim(address, ' ')) AS address)
    FROM wallet_owners WHERE owner_id IS NOT NULL
)
SELECT address, owner_id, owner_name, source_kind,
       count(DISTINCT owner_id) OVER (PARTITION BY address) AS owner_count
FROM records
QUALIFY row_number() OVER (
    PARTITION BY address ORDER BY reported_at DESC NULLS LAST, record_id DESC) = 1
