SELECT block_number, log_index, contract, params[1] AS owner, params[2] AS spender, label AS spender_label, tx_from,
       tx_from <> params[1] AS relayed
FROM exported_events JOIN parents USING (block_number, transaction_hash) LEFT JOIN known_labels ON account = params[2]
WHERE event_name = 'Approval' AND lower(data[3:66]) = repeat('f', 64)
  AND coalesce(label, '') NOT IN ('exchange', 'pool')
