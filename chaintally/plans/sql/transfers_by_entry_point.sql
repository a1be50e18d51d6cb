SELECT contract,
       CASE WHEN tx_from IS NULL THEN 'unknown' WHEN tx_to = contract THEN 'direct' ELSE 'indirect' END AS route,
       coalesce(entry_name, sighash, 'none') AS entry_point, count(*) AS transfers,
       sum(e.params[3]::BIGNUM)::VARCHAR AS volume, count(DISTINCT tx_from) AS callers
FROM exported_events e LEFT JOIN parents USING (block_number, transaction_hash)
LEFT JOIN function_by_selector ON sighash = sig_hash
WHERE event_name = 'Transfer' GROUP BY ALL
