SELECT probe_id, IF(p.account IS NULL OR p.block_number IS NULL, NULL, coalesce(sum(change)::VARCHAR, '0')) AS balance
FROM state_probes p
LEFT JOIN legs l ON l.is_account AND l.contract = lower(p.contract) AND l.account = lower(p.account)
                AND l.block_number <= p.block_number
GROUP BY probe_id, p.account, p.block_number
