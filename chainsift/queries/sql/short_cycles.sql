WITH two AS (
    SELECT x.src AS a, x.dst AS b, y.dst AS c
    FROM directed_edges x JOIN directed_edges y ON y.src = x.dst
), found AS (
    SELECT a, 2 AS wallets FROM two WHERE c = a
    UNION ALL
    SELECT a, 3 FROM two JOIN directed_edges ON src = c AND dst = a
    UNION ALL
    SELECT x.a, 4 FROM two x JOIN two y ON y.a = x.c AND y.c = x.a WHERE x.a <> x.c AND x.b <> y.b
)
SELECT address, count(*) FILTER (wallets = 2) AS cycles_2,
       count(*) FILTER (wallets = 3) AS cycles_3,
       count(*) FILTER (wallets = 4) AS cycles_4, count(wallets) AS cycle_count
FROM wallet_index LEFT JOIN found ON a = address
GROUP BY address
