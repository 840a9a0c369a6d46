SELECT load_seq, block_number, log_index, tx_hash, ts, src, dst, amount, gas_used
FROM clean_transfers
