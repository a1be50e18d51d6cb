SELECT contract, delegate, row_number() OVER chain AS event_no, block_number, log_index,
       lag(block_number) OVER chain AS previous_block, lag(new_balance, 1, '0') OVER chain AS expected, previous_balance
FROM live_events WHERE event_name = 'DelegateVotesChanged'
WINDOW chain AS (PARTITION BY contract, delegate ORDER BY seq)
QUALIFY expected <> previous_balance
