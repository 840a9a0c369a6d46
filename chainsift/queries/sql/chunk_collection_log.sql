WITH requests AS (
    SELECT p.*,
           (SELECT count(*) FROM page_entries e WHERE e.page_id = p.page_id) AS entries,
           (SELECT count(*) FROM page_entries e WHERE e.page_id = p.page_id AND in_period) AS kept,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.result')::VARCHAR = '[]'
               AS said_empty
    FROM api_pages p
    WHERE end_block >= start_block
), chunks AS (
    SELECT run_id, max(end_block) AS run_end,
           unnest(generate_series(min(start_block), max(end_block), 200000)) AS chunk_start
    FROM requests GROUP BY run_id
)
SELECT c.run_id, chunk_start, least(chunk_start + 199999, run_end) AS chunk_end,
       count(page_id) AS page_count, coalesce(sum(entries), 0)::BIGINT AS entry_count,
       coalesce(sum(kept), 0)::BIGINT AS kept_count,
       CASE WHEN count(page_id) = 0 THEN 'missing' WHEN sum(entries) > 0 THEN 'ok'
            WHEN bool_or(said_empty) THEN 'empty' ELSE 'failed' END AS status
FROM chunks c
LEFT JOIN requests r
    ON r.run_id = c.run_id AND r.start_block BETWEEN chunk_start AND chunk_start + 199999
GROUP BY c.run_id, chunk_start, run_end
