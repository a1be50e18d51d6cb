SELECT block_number, transaction_hash, contract, log_index, block_time,
       params[1] AS delegator, params[2] AS from_delegate, params[3] AS to_delegate
FROM exported_events WHERE watched AND event_name = 'DelegateChanged'
