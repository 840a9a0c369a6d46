SELECT places AS decimals, count(*) AS transfer_count, count(*) FILTER (amount = 0) AS zero_count,
       count(*) FILTER (amount IS NULL) AS overflow_count,
       min(amount) FILTER (amount > 0) AS min_positive_amount, max(amount) AS max_amount
FROM parsed_rows
WHERE load_seq = first_seq
GROUP BY places
