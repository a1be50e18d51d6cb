SELECT contract, account, coalesce((sum(amount) FILTER (incoming))::VARCHAR, '0') AS received,
       coalesce((sum(amount) FILTER (NOT incoming))::VARCHAR, '0') AS sent, sum(change)::VARCHAR AS balance
FROM legs WHERE is_account GROUP BY ALL
