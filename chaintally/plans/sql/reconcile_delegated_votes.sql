WITH backing AS (
    SELECT contract, delegate, sum(balance) AS held
    FROM latest_delegates LEFT JOIN balances USING (contract, account) GROUP BY ALL)
SELECT contract, delegate, coalesce(votes, '0') AS reported, coalesce(held::VARCHAR, '0') AS delegated,
       (reported::BIGNUM - delegated::BIGNUM)::VARCHAR AS difference
FROM latest_votes FULL JOIN backing USING (contract, delegate) WHERE delegate <> '0x' || repeat('0', 40)
