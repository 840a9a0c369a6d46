WITH loyal AS (
    SELECT min(counterparty) AS partner, is_out, sum(units) AS units
    FROM transfer_legs
    GROUP BY address, is_out
    HAVING count(DISTINCT counterparty) = 1
)
SELECT address,
       count(*) FILTER (is_out) AS unique_sender_nodes_count,
       count(*) FILTER (NOT is_out) AS unique_receiver_nodes_count,
       coalesce(sum(units) FILTER (is_out), 0)::DOUBLE / 1e18 AS unique_sender_total_amount,
       coalesce(sum(units) FILTER (NOT is_out), 0)::DOUBLE / 1e18 AS unique_receiver_total_amount
FROM wallet_index LEFT JOIN loyal ON partner = address
GROUP BY address
