SELECT contract, to_address AS collector, count(*) AS claimants, sum(amount)::VARCHAR AS collected
FROM (SELECT * FROM sends_after_claim QUALIFY seq = min(seq) OVER (PARTITION BY contract, claimant))
WHERE to_address <> '0x' || repeat('0', 40)
  AND to_address NOT IN (SELECT account FROM known_labels WHERE label IN ('exchange', 'pool'))
GROUP BY ALL HAVING claimants >= 3
