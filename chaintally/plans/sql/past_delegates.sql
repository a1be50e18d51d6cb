SELECT probe_id,
       IF(p.account IS NULL OR p.block_number IS NULL, NULL,
          coalesce(arg_max(to_delegate, seq), '0x' || repeat('0', 40))) AS delegate,
       max(e.block_number) AS from_block
FROM state_probes p
LEFT JOIN live_events e ON event_name = 'DelegateChanged' AND e.contract = lower(p.contract)
                       AND e.delegator = lower(p.account) AND e.block_number <= p.block_number
GROUP BY probe_id, p.account, p.block_number
