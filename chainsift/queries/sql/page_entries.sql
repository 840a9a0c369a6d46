-- Every entry of every successful page, with its time.
WITH bodies AS (
    SELECT page_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_pages
), lists AS (
    SELECT page_id, json_extract(doc, '$.result[*]') AS entries
    FROM bodies
    WHERE json_extract(doc, '$.status')::VARCHAR = '"1"' AND json_type(doc, '$.result') = 'ARRAY'
), flat AS (
    SELECT page_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists
)
SELECT *, try_cast(regexp_extract(entry ->> 'timeStamp', '^ *([0-9]{1,11}) *$', 1) AS BIGINT) AS ts,
       coalesce(ts BETWEEN 1602547200 AND 1722988800, false) AS in_period
FROM flat
