WITH saved AS (SELECT * FROM cursors WHERE stream_id = 'token_events')
SELECT event_name, block_number, transaction_hash, contract, log_index, block_time, params
FROM live_events WHERE coalesce(epoch(block_time) <= (SELECT nullif(block_timestamp, 0) FROM saved), true)
UNION
SELECT event_name, block_number, transaction_hash, contract, log_index, block_time, params
FROM exported_events WHERE coalesce(block_number > (SELECT block_number FROM saved), true)
