WITH shapes AS (
    SELECT address, in_neighbor_count AS senders, out_neighbor_count AS receivers,
           senders > 0 AND receivers = 0 AS is_pocket,
           senders > 10 AND receivers > 0 AND (receivers < 5 OR receivers < senders // 4)
               AS is_bottleneck
    FROM wallet_neighbours
)
SELECT *,
       address IN (SELECT dst FROM directed_edges JOIN shapes s ON s.address = src
                   WHERE s.is_bottleneck) AS is_receiver,
       senders > 0 AND receivers > 10 AS is_passthrough
FROM shapes
