SELECT call_id, function_name,
       CASE WHEN f.entry_id IS NULL THEN 'unknown_function' WHEN output IS NULL THEN 'failed' ELSE status END AS status,
       items AS results
FROM contract_calls
LEFT JOIN function_by_name f ON function_name = entry_name
LEFT JOIN unpacked u ON source = 'reply' AND u.entry_id = f.entry_id AND raw = output
