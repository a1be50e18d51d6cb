SELECT contract, claimant, block_number, log_index, block_time AS claimed_at, amount
FROM live_events WHERE event_name = 'Claim'
QUALIFY seq = min(seq) OVER (PARTITION BY contract, claimant)
