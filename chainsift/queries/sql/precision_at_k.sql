WITH marked AS (
    SELECT *, coalesce(list_contains(tag_labels, 'suspect'), false) AS positive
    FROM ranked_scores LEFT JOIN address_tags USING (address)
), areas AS (
    SELECT model_name, avg((sign(p.recon_mse - n.recon_mse) + 1) / 2) AS auc
    FROM marked p JOIN marked n USING (model_name)
    WHERE p.positive AND NOT n.positive
    GROUP BY model_name
)
SELECT model_name, k, count(*) FILTER (place <= k) AS taken,
       count(*) FILTER (place <= k AND positive) AS hits, hits / taken AS precision_k,
       coalesce(hits / nullif(count(*) FILTER (positive), 0), 0) AS recall_k, min(auc) AS auc
FROM (SELECT *, unnest([10, 100, 1000]) AS k FROM marked) LEFT JOIN areas USING (model_name)
GROUP BY model_name, k
