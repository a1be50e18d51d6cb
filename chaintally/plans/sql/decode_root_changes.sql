SELECT block_number, transaction_hash, contract, log_index, block_time, params[1] AS merkle_root
FROM exported_events WHERE watched AND event_name = 'MerkleRootChanged'
