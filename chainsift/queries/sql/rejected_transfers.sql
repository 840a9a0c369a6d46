SELECT load_seq, reason, CASE WHEN reason = 'repeat' THEN first_seq END AS first_load_seq,
       tx_hash, raw_value
FROM parsed_rows
WHERE reason IS NOT NULL
