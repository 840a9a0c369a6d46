SELECT a.src AS exchange_wallet, b.src AS via_1, c.src AS via_2, c.dst AS deposit_wallet,
       a.net_value AS value_1, b.net_value AS value_2, c.net_value AS value_3
FROM netted_edges a JOIN netted_edges b ON b.src = a.dst JOIN netted_edges c ON c.src = b.dst
WHERE a.src IN (SELECT exchange_address FROM deposit_wallets)
  AND b.src NOT IN (SELECT exchange_address FROM deposit_wallets)
  AND c.src NOT IN (SELECT exchange_address FROM deposit_wallets)
  AND c.dst IN (SELECT address FROM deposit_wallets)
