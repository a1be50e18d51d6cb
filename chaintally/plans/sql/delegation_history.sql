SELECT contract, delegator, row_number() OVER periods AS period_no, to_delegate AS delegate,
       block_number AS from_block, lead(block_number) OVER periods AS to_block
FROM (SELECT * FROM live_events WHERE event_name = 'DelegateChanged'
      QUALIFY to_delegate IS DISTINCT FROM lag(to_delegate) OVER (PARTITION BY contract, delegator ORDER BY seq))
WINDOW periods AS (PARTITION BY contract, delegator ORDER BY seq)
