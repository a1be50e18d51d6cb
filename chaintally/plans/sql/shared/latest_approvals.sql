SELECT contract, owner, spender, value, block_number,
       value = '115792089237316195423570985008687907853269984665640564039457584007913129639935' AS unlimited
FROM live_events WHERE event_name = 'Approval'
QUALIFY seq = max(seq) OVER (PARTITION BY contract, owner, spender)
