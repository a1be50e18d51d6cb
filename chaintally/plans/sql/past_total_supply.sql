SELECT probe_id, lower(p.contract) AS contract, p.block_number,
       coalesce(sum(-change)::VARCHAR, IF(p.block_number IS NULL, NULL, '0')) AS supply
FROM state_probes p
LEFT JOIN legs l ON NOT l.is_account AND l.contract = lower(p.contract) AND l.block_number <= p.block_number
GROUP BY probe_id, p.contract, p.block_number
