WITH leaves AS (
    SELECT src AS feeder
    FROM netted_edges
    JOIN wallet_neighbours n ON n.address = dst JOIN wallet_flows f ON f.address = dst
    WHERE counterparty_count = 1
      AND dst NOT IN (SELECT address FROM genesis_and_horizon WHERE label = 'H_horizon')
      AND total_in_amount <= (SELECT quantile_cont(total_in_amount, 0.9) FROM wallet_flows)
)
SELECT address, out_neighbor_count AS receivers, count(feeder) AS leaf_count,
       leaf_count > 100 AS is_supernode
FROM wallet_neighbours LEFT JOIN leaves ON feeder = address
WHERE out_neighbor_count >= 20
GROUP BY address, out_neighbor_count
