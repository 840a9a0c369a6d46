SELECT coalesce(array_to_string(labels, '+'), '') AS combination, count(*) AS wallet_count,
       count(is_exchange) AS tagged_count, count(*) FILTER (is_exchange) AS exchange_count,
       exchange_count / nullif(tagged_count, 0) AS exchange_share
FROM pattern_labels LEFT JOIN address_tags USING (address)
GROUP BY labels
