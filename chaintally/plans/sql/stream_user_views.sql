SELECT IF(event_name = 'Transfer', 'transfers_by_day', 'approvals_by_spender') AS view_name, contract,
       IF(event_name = 'Transfer', block_time::DATE::VARCHAR, params[2]) AS group_key,
       count(*) AS events, sum(params[3]::BIGNUM)::VARCHAR AS total, total::DOUBLE / count(*) AS avg_value
FROM delivered_events WHERE network = 'mainnet' AND standing AND event_name IN ('Transfer', 'Approval')
GROUP BY view_name, contract, group_key
