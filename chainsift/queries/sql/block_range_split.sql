WITH RECURSIVE blocks AS (
    SELECT block_no, count(*) AS transfers,
           sum(count(*)) OVER (ORDER BY block_no)::BIGINT AS through
    FROM parsed_rows
    WHERE load_seq = first_seq AND block_no IS NOT NULL
    GROUP BY block_no
), ranges(range_no, opens, closes) AS (
    SELECT 0::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT range_no + 1, closes,
           (SELECT max(through) FROM blocks
            WHERE through <= closes + 10000 OR through - transfers = closes)
    FROM ranges
    WHERE closes < (SELECT max(through) FROM blocks)
)
SELECT range_no, min(block_no) AS first_block, max(block_no) AS last_block,
       sum(transfers)::BIGINT AS transfer_count
FROM ranges JOIN blocks ON through > opens AND through <= closes
GROUP BY range_no
