SELECT lower(contract) AS contract, function_name, last(items ORDER BY block_number, call_id) AS results,
       max(block_number) AS block_number, count(DISTINCT items) > 1 AS has_changed
FROM contract_calls
JOIN function_by_name f ON function_name = entry_name
JOIN unpacked u ON source = 'reply' AND u.entry_id = f.entry_id AND raw = output
WHERE kind = 'view' AND len(params) = 0 AND status = 'ok'
GROUP BY 1, 2
