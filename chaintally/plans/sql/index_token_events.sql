SELECT 'evt' || lower(regexp_replace(event_name, '([A-Z])', '_\1', 'g')) AS table_name,
       block_number, transaction_hash, contract, log_index, block_time, month, params, 1::TINYINT AS sign
FROM delivered_events WHERE network = 'mainnet' AND standing AND watched
