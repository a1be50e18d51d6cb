SELECT event_name, block_number, transaction_hash, contract, log_index, block_time, params, 1::BIGINT AS net_sign
FROM delivered_events WHERE network = 'mainnet' AND standing AND watched
