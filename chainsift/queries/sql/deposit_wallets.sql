SELECT w.address, e.dst AS exchange_address,
       (SELECT count(*) FROM netted_edges i WHERE i.dst = w.address) AS net_senders,
       total_in_tx_count AS received_count, total_in_amount AS received_amount
FROM wallet_neighbours w
JOIN wallet_flows f ON f.address = w.address
JOIN directed_edges e ON e.src = w.address
JOIN netted_edges n ON n.src = e.src AND n.dst = e.dst
JOIN wallet_neighbours x ON x.address = e.dst
WHERE w.out_neighbor_count = 1 AND x.in_neighbor_count >= 10 AND net_senders >= 5
