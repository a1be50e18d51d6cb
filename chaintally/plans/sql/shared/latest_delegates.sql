SELECT contract, delegator AS account, arg_max(to_delegate, seq) AS delegate, max(block_number) AS block_number,
       count(*) AS changes
FROM live_events WHERE event_name = 'DelegateChanged' GROUP BY contract, delegator
