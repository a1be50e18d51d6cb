-- The end-of-day balances of each day's active accounts, summed and averaged.
SELECT contract, active.day, count(DISTINCT account) AS active_accounts, sum(change)::VARCHAR AS balance_sum,
       balance_sum::DOUBLE / active_accounts AS avg_active_wallet_balance
FROM (SELECT DISTINCT contract, account, day FROM legs WHERE is_account) active
JOIN legs USING (contract, account)
WHERE legs.day <= active.day
GROUP BY contract, active.day
