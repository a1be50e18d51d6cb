SELECT block_number, transaction_hash, contract, log_index, block_time,
       params[1] AS owner, params[2] AS spender, params[3] AS value
FROM exported_events WHERE watched AND event_name = 'Approval'
