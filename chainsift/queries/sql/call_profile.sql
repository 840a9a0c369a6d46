WITH fields AS (
    SELECT address, unnest(['method_id', 'function_name', 'input_data']) AS field_name,
           unnest([method_id, function_name, input_data]) AS field_value
    FROM transfer_legs JOIN investigated_wallets USING (address)
)
SELECT address, field_name,
       (row_number() OVER (PARTITION BY address, field_name
                           ORDER BY count(*) DESC, field_value))::INT AS value_rank,
       field_value, count(*) AS transfer_count
FROM fields
WHERE field_value <> ''
GROUP BY address, field_name, field_value
QUALIFY value_rank <= CASE WHEN field_name = 'input_data' THEN 5 ELSE 10 END
