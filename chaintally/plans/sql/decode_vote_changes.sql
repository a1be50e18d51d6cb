SELECT block_number, transaction_hash, contract, log_index, block_time,
       params[1] AS delegate, params[2] AS previous_balance, params[3] AS new_balance
FROM exported_events WHERE watched AND event_name = 'DelegateVotesChanged'
