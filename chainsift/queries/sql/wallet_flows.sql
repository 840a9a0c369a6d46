SELECT address, total_in_tx_count, total_out_tx_count, total_in_amount, total_out_amount,
       coalesce(total_in_amount / nullif(total_in_tx_count, 0), 0) AS avg_in_amount,
       coalesce(total_out_amount / nullif(total_out_tx_count, 0), 0) AS avg_out_amount,
       total_in_gas_used, total_out_gas_used,
       coalesce(total_in_gas_used / nullif(total_in_tx_count, 0), 0) AS avg_in_gas_used,
       coalesce(total_out_gas_used / nullif(total_out_tx_count, 0), 0) AS avg_out_gas_used,
       coalesce(total_in_amount / nullif(total_in_gas_used, 0), 0) AS recv_gas_efficiency,
       coalesce(total_out_amount / nullif(total_out_gas_used, 0), 0) AS send_gas_efficiency
FROM stream_wallet_totals
