SELECT block_number, log_index, (generate_subscripts(params, 1) - 1)::INT AS position, contract,
       abi_name || '_'
           || regexp_replace(lower(regexp_replace(event_name, '([A-Z])', '_\1', 'g')), '^_', '') AS table_name,
       regexp_replace(lower(regexp_replace(unnest(fields).name, '([A-Z])', '_\1', 'g')), '^_', '') AS param_name,
       unnest(params) AS value
FROM matched_logs WHERE delivery_id IS NULL AND status = 'ok'
