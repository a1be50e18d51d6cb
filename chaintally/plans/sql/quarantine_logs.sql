SELECT block_number, log_index, contract, event_name, status AS reason, topics, data
FROM matched_logs WHERE delivery_id IS NULL AND status <> 'ok'
