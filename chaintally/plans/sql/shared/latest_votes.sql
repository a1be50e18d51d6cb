SELECT contract, delegate, arg_max(new_balance, seq) AS votes, max(block_number) AS block_number
FROM live_events WHERE event_name = 'DelegateVotesChanged' GROUP BY ALL
