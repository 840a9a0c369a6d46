SELECT address, row_number() OVER (ORDER BY address) - 1 AS node_index
FROM transfer_legs
GROUP BY address
