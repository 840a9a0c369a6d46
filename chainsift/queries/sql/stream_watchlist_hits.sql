SELECT load_seq, CASE WHEN is_out THEN 'out' ELSE 'in' END AS direction, address, counterparty, ts,
       amount,
       address IN (SELECT address FROM anomaly_scores WHERE model_name = 'gat_ae' AND anomaly_z2)
           AS is_anomalous,
       address IN (SELECT address FROM address_tags WHERE list_contains(tag_labels, 'suspect'))
           AS is_suspect
FROM transfer_legs
WHERE is_anomalous OR is_suspect
