WITH cut AS (
    SELECT net_value AS cut_value
    FROM exact_netted_edges
    QUALIFY row_number() OVER (ORDER BY net_value DESC) - 1 = count(*) OVER () // 100
)
SELECT address, count(*) FILTER (address = src) AS large_out_edges,
       count(*) FILTER (address = dst) AS large_in_edges, min(cut_value)::DOUBLE / 1e18 AS cut_value
FROM exact_netted_edges JOIN cut ON net_value >= cut_value
JOIN wallet_index ON address IN (src, dst)
GROUP BY address
