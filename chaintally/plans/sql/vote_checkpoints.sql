SELECT contract, delegate AS account,
       row_number() OVER (PARTITION BY contract, delegate ORDER BY block_number) - 1 AS position,
       block_number AS from_block, arg_max(new_balance, seq) AS votes,
       count(*) OVER (PARTITION BY contract, delegate) AS num_checkpoints
FROM live_events WHERE event_name = 'DelegateVotesChanged' GROUP BY contract, delegate, block_number
