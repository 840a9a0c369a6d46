SELECT load_seq, block_no AS block_number, log_no AS log_index, tx_hash, ts,
       DATE '1970-01-01' + (ts // 86400)::INT AS tx_day, src, dst, amount, allowed AS gas_limit,
       CASE WHEN used > 0 THEN used ELSE allowed END AS gas_used,
       method_id, function_name, input_data
FROM parsed_rows
WHERE reason IS NULL
