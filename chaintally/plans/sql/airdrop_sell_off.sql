WITH sent AS (
    SELECT contract, claimant, min(block_time) AS first_send_at,
           sum(amount) FILTER (block_time <= claimed_at + INTERVAL 604800 SECOND) AS in_week
    FROM sends_after_claim GROUP BY ALL)
SELECT contract, claimant, claimed_at, amount, first_send_at, coalesce(in_week::VARCHAR, '0') AS sent_in_week,
       coalesce(balance::VARCHAR, '0') AS balance
FROM first_claims LEFT JOIN sent USING (contract, claimant)
LEFT JOIN (SELECT contract, account AS claimant, balance FROM balances) USING (contract, claimant)
