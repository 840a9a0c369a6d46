-- The netted edges with their value in units of 10^-18.
SELECT address AS src, counterparty AS dst,
       sum(CASE WHEN is_out THEN units ELSE -units END) AS net_value,
       sum(CASE WHEN is_out THEN 1 ELSE -1 END)::BIGINT AS net_count, min(l.ts) AS first_tx_time
FROM transfer_legs l JOIN chain_order USING (load_seq)
GROUP BY address, counterparty
HAVING net_value > 0 OR (net_value = 0 AND arg_min(is_out, place))
