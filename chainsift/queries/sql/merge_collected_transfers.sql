WITH copies AS (
    SELECT tx_hash, log_index, transaction_index, from_address, to_address, raw_value, time_stamp,
           'stored' AS side
    FROM parsed_rows WHERE load_seq = first_seq
    UNION ALL
    SELECT tx_hash, log_index, transaction_index, from_address, to_address, raw_value, time_stamp,
           'new'
    FROM kept_entries
)
SELECT * EXCLUDE (side), CASE WHEN count(*) OVER same = 2 THEN 'both' ELSE side END AS origin
FROM copies
WINDOW same AS (PARTITION BY tx_hash, log_index, transaction_index)
QUALIFY side = max(side) OVER same
