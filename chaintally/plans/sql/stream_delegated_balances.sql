SELECT contract, delegate, count(*) AS delegators, coalesce(sum(balance)::VARCHAR, '0') AS delegated
FROM latest_delegates LEFT JOIN balances USING (contract, account)
WHERE '0x' || repeat('0', 40) NOT IN (account, delegate) GROUP BY contract, delegate
