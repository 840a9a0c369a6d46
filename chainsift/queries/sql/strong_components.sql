WITH RECURSIVE reach(src, dst) AS (
    SELECT address, address FROM wallet_index
    UNION
    SELECT r.src, e.dst FROM reach r JOIN directed_edges e ON e.src = r.dst
), members AS (
    SELECT a.src AS address, min(a.dst) AS component, count(*) AS wallets
    FROM reach a JOIN reach b ON a.src = b.dst AND a.dst = b.src
    GROUP BY a.src
), inside AS (
    SELECT unnest([src, dst]) AS wallet
    FROM keyed_edges JOIN members s ON s.address = src JOIN members d ON d.address = dst
    WHERE s.component = d.component
)
SELECT address, component, CASE WHEN wallets > 1 THEN wallets ELSE 0 END AS scc_size,
       count(wallet) AS cycle_tx_count
FROM members LEFT JOIN inside ON wallet = address
GROUP BY address, component, wallets
