WITH flagged AS (
    SELECT model_name, coalesce(list(address) FILTER (is_anomaly_top5pct = 1), []) AS wallets
    FROM anomaly_scores
    GROUP BY model_name
)
SELECT a.model_name AS model_a, b.model_name AS model_b, len(a.wallets) AS size_a,
       len(b.wallets) AS size_b, len(list_intersect(a.wallets, b.wallets)) AS common_count,
       size_a + size_b - common_count AS union_count,
       coalesce(common_count / nullif(union_count, 0), 0) AS jaccard,
       coalesce(common_count / nullif(least(size_a, size_b), 0), 0) AS overlap_coefficient,
       coalesce(common_count / nullif(size_a, 0), 0) AS precision_a_to_b,
       coalesce(common_count / nullif(size_b, 0), 0) AS recall_a_to_b,
       coalesce(2 * common_count / nullif(size_a + size_b, 0), 0) AS f1
FROM flagged a JOIN flagged b ON a.model_name < b.model_name
