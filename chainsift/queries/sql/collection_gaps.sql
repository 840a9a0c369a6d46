WITH covered AS (
    SELECT run_id, start_block,
           max(end_block) OVER (PARTITION BY run_id ORDER BY start_block, page_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM api_pages
    WHERE end_block >= start_block
)
SELECT run_id, reached + 1 AS gap_start, start_block - 1 AS gap_end,
       start_block - reached - 1 AS block_count
FROM covered
WHERE start_block > reached + 1
