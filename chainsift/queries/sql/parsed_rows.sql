-- Every raw row with its typed values and the reason, if any, to drop it.
WITH numbers AS (
    SELECT *,
           min(load_seq) OVER (PARTITION BY tx_hash, log_index, transaction_index) AS first_seq,
           try_cast(regexp_extract(block_number, '^ *([0-9]{1,11}) *$', 1) AS BIGINT) AS block_no,
           try_cast(regexp_extract(log_index, '^ *([0-9]{1,11}) *$', 1) AS BIGINT) AS log_no,
           try_cast(regexp_extract(time_stamp, '^ *([0-9]{1,11}) *$', 1) AS BIGINT) AS ts,
           ('0' || regexp_extract(coalesce(gas, ''), '^ *([0-9]{1,11}) *$', 1))::BIGINT AS allowed,
           ('0' || regexp_extract(coalesce(gas_used, ''), '^ *([0-9]{1,11}) *$', 1))::BIGINT
               AS used,
           ('0' || regexp_extract(coalesce(token_decimal, ''), '^ *([0-9]{1,11}) *$', 1))::BIGINT
               AS places,
           ltrim(regexp_extract(coalesce(raw_value, ''), '^ *([0-9]+) *$', 1), '0') AS digits,
           nullif(lower(trim(from_address, ' ')), '') AS src,
           nullif(lower(trim(to_address, ' ')), '') AS dst
    FROM token_transfers
), shifted AS (
    SELECT *,
           lpad(left(digits || repeat('0', 18), greatest(length(digits) + 18 - places, 0)), 38, '0')
               AS scaled
    FROM numbers
)
SELECT *,
       CASE WHEN length(digits) - places <= 20
            THEN (left(scaled, 20) || '.' || right(scaled, 18))::DECIMAL(38, 18) END AS amount,
       CASE WHEN load_seq > first_seq THEN 'repeat'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN src IS NULL OR dst IS NULL THEN 'blank_address'
            WHEN src = dst THEN 'self_transfer'
            WHEN length(digits) - places > 20 THEN 'amount_overflow' END AS reason
FROM shifted
