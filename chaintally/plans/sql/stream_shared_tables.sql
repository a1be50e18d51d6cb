SELECT IF(watched, 'watched_events', 'other_events') AS stream_id, event_name, block_number, transaction_hash,
       contract, log_index, params, 1::BIGINT AS net_sign,
       (SELECT arg_max(block_number, delivery_id) FROM deliveries WHERE network = 'mainnet') AS cursor_block
FROM delivered_events WHERE network = 'mainnet' AND standing
