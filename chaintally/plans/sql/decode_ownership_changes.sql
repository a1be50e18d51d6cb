SELECT block_number, transaction_hash, contract, log_index, block_time,
       params[1] AS previous_owner, params[2] AS new_owner
FROM exported_events WHERE watched AND event_name = 'OwnershipTransferred'
