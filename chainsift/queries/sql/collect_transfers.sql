WITH shifted AS (
    SELECT *,
           ('0' || regexp_extract(coalesce(token_decimal, ''), '^ *([0-9]{1,11}) *$', 1))::BIGINT
               AS places,
           ltrim(regexp_extract(coalesce(raw_value, ''), '^ *([0-9]+) *$', 1), '0') AS digits,
           lpad(left(digits || repeat('0', 18), greatest(length(digits) + 18 - places, 0)), 38, '0')
               AS scaled
    FROM kept_entries
)
SELECT tx_hash, log_index, transaction_index, page_id, ts, from_address, to_address,
       CASE WHEN length(digits) - places <= 20
            THEN (left(scaled, 20) || '.' || right(scaled, 18))::DECIMAL(38, 18) END AS amount
FROM shifted
