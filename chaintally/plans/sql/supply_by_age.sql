-- What is left of a balance lies in the newest lots.
WITH lots AS (
    SELECT contract, account, week, amount,
           balance - (sum(amount) OVER (PARTITION BY contract, account ORDER BY seq DESC) - amount) AS unexplained
    FROM legs JOIN balances USING (contract, account, is_account)
    WHERE is_account AND incoming AND account <> counterparty AND value <> '0')
SELECT contract, week, sum(least(amount, unexplained))::VARCHAR AS amount, count(DISTINCT account) AS holders
FROM lots WHERE unexplained > '0'::BIGNUM GROUP BY ALL
