SELECT address, recon_mse, coalesce(total_in_tx_count, 0) AS in_count,
       coalesce(total_out_tx_count, 0) AS out_count, coalesce(total_in_amount, 0) AS in_amount,
       coalesce(total_out_amount, 0) AS out_amount, first_tx_time, last_tx_time,
       counterparty AS top_counterparty,
       coalesce(transfer_count / (in_count + out_count), 0) AS top_share,
       top_share > 0.6 AS is_concentrated
FROM investigated_wallets
LEFT JOIN stream_wallet_totals USING (address)
LEFT JOIN (SELECT * FROM counterparty_ranks WHERE count_rank = 1) USING (address)
