WITH RECURSIVE paid AS (
    SELECT src, dst, sum(units) AS units FROM exact_transfers GROUP BY ALL HAVING sum(units) > 0
), peeling AS (
    SELECT i.dst AS address, i.src AS payer, o.dst AS onward, i.units AS got, o.units AS passed
    FROM (SELECT * FROM paid QUALIFY count(*) OVER (PARTITION BY dst) = 1) i
    JOIN (
        SELECT * FROM paid QUALIFY row_number() OVER (PARTITION BY src ORDER BY units DESC, dst) = 1
    ) o ON o.src = i.dst
    WHERE o.units < i.units AND o.units > i.units - o.units
), chained AS (
    SELECT *, address AS chain_start, payer AS funder, 1::BIGINT AS chain_position
    FROM peeling WHERE address NOT IN (SELECT onward FROM peeling)
    UNION ALL
    SELECT p.*, c.chain_start, c.funder, c.chain_position + 1
    FROM chained c JOIN peeling p ON p.address = c.onward
)
SELECT address, chain_start, funder, chain_position,
       count(*) OVER (PARTITION BY chain_start) AS chain_length,
       got::DOUBLE / 1e18 AS received_amount, passed::DOUBLE / 1e18 AS passed_amount,
       (
           SELECT coalesce(sum(units)::DOUBLE, 0) / 1e18
           FROM paid JOIN deposit_wallets d ON d.address = dst
           WHERE src = c.address AND dst <> c.onward
       ) AS cashed_amount
FROM chained c
QUALIFY chain_length > 1
