SELECT probe_id,
       IF(p.account IS NULL OR p.block_number IS NULL, NULL, coalesce(arg_max(new_balance, seq), '0')) AS votes,
       max(e.block_number) AS from_block
FROM state_probes p
LEFT JOIN live_events e ON event_name = 'DelegateVotesChanged' AND e.contract = lower(p.contract)
                       AND e.delegate = lower(p.account) AND e.block_number <= p.block_number
GROUP BY probe_id, p.account, p.block_number
