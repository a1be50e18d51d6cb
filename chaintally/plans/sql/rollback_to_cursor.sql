SELECT event_name, block_number, transaction_hash, contract, log_index, block_time, params, net AS cancel_rows
FROM stored_events
WHERE net > 0 AND epoch(block_time) > (SELECT nullif(block_timestamp, 0) FROM cursors WHERE stream_id = 'token_events')
