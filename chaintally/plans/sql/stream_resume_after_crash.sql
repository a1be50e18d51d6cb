SELECT event_name, month, count(*) AS events, count(*) AS net_sign,
       (SELECT arg_max(block_number, delivery_id) FROM deliveries WHERE network = 'mainnet') AS cursor_block,
       (SELECT arg_max(block_hash, delivery_id) FROM deliveries WHERE network = 'mainnet') AS cursor_hash
FROM delivered_events WHERE network = 'mainnet' AND standing AND watched GROUP BY event_name, month
