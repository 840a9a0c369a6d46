SELECT address,
       (row_number() OVER (PARTITION BY address ORDER BY ts DESC, block_number DESC NULLS LAST,
                           log_index DESC NULLS LAST, load_seq DESC))::INT AS recency,
       CASE WHEN is_out THEN 'out' ELSE 'in' END AS direction, counterparty, ts, tx_hash, amount
FROM transfer_legs JOIN investigated_wallets USING (address)
QUALIFY recency <= 10
