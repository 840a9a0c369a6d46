-- The first copy of each page entry in the study period.
SELECT entry ->> 'hash' AS tx_hash, entry ->> 'logIndex' AS log_index,
       entry ->> 'transactionIndex' AS transaction_index, page_id, ts,
       entry ->> 'from' AS from_address, entry ->> 'to' AS to_address,
       entry ->> 'value' AS raw_value, entry ->> 'tokenDecimal' AS token_decimal,
       entry ->> 'timeStamp' AS time_stamp
FROM page_entries
WHERE in_period
QUALIFY row_number() OVER (
    PARTITION BY tx_hash, log_index, transaction_index ORDER BY page_id, place) = 1
