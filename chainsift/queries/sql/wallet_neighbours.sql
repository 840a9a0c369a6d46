WITH counts AS (
    SELECT address, count(DISTINCT counterparty) FILTER (NOT is_out) AS senders,
           count(DISTINCT counterparty) FILTER (is_out) AS receivers,
           count(DISTINCT counterparty) AS either,
           count(DISTINCT {'wallet': counterparty, 'hash': tx_hash}) AS degree
    FROM transfer_legs
    GROUP BY address
)
SELECT address, senders AS in_neighbor_count, receivers AS out_neighbor_count,
       senders + receivers - either AS bidirectional_counterparties, either AS counterparty_count,
       degree / (count(*) OVER () - 1) AS degree_centrality
FROM counts
