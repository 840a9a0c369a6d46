WITH declared AS (
    SELECT lower(trim(address, ' ')) AS address, count(*) AS lines,
           sum(replace(coalesce(quantity, 0)::DECIMAL(38, 18)::VARCHAR, '.', '')::BIGNUM) AS stated
    FROM (SELECT DISTINCT * FROM trade_statements)
    WHERE lower(trim(trade_type, ' ')) = 'transfer_in' AND trim(address, ' ') <> ''
    GROUP BY ALL
), received AS (
    SELECT dst AS address, sum(units) AS seen FROM exact_transfers GROUP BY dst
)
SELECT address, exchange_address IS NOT NULL AS is_deposit_wallet,
       coalesce(seen, 0)::DOUBLE / 1e18 AS onchain_amount,
       coalesce(stated, 0)::DOUBLE / 1e18 AS declared_amount,
       coalesce(lines, 0) AS statement_count,
       (coalesce(seen, 0) - coalesce(stated, 0))::DOUBLE / 1e18 AS difference,
       CASE WHEN lines IS NULL THEN 'undeclared' WHEN seen IS NULL THEN 'not_on_chain'
            WHEN seen > stated THEN 'under_declared' WHEN seen < stated THEN 'over_declared'
            ELSE 'match' END AS status,
       owner_id
FROM deposit_wallets FULL JOIN declared USING (address)
LEFT JOIN received USING (address) LEFT JOIN address_owners USING (address)
