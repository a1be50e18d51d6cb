SELECT block_number, transaction_hash, contract, log_index, block_time, params[1] AS claimant, params[2] AS amount
FROM exported_events WHERE watched AND event_name = 'Claim'
