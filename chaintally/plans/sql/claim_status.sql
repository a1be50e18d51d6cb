SELECT p.contract, p.account, count(seq) > 0 AS is_claimed, count(seq) AS claims,
       coalesce(sum(e.amount::BIGNUM)::VARCHAR, '0') AS amount
FROM (SELECT DISTINCT lower(contract) AS contract, lower(account) AS account FROM state_probes) p
LEFT JOIN live_events e ON event_name = 'Claim' AND e.contract = p.contract AND e.claimant = p.account
WHERE p.account IS NOT NULL GROUP BY ALL
