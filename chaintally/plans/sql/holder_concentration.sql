WITH ranked AS (
    SELECT contract, balance, row_number() OVER largest_first AS place, sum(balance) OVER largest_first AS so_far,
           count(*) OVER (PARTITION BY contract) AS n, sum(balance) OVER (PARTITION BY contract) AS whole
    FROM balances WHERE is_account AND balance > '0'::BIGNUM
    WINDOW largest_first AS (PARTITION BY contract ORDER BY balance DESC, account))
SELECT contract, n AS holders, whole::VARCHAR AS held,
       (sum(balance) FILTER (place <= 10))::DOUBLE / whole::DOUBLE AS top10_share,
       min(place) FILTER (so_far + so_far > whole) AS majority_holders,
       sum((2 * (n - place + 1) - n - 1) * balance::DOUBLE) / (n * whole::DOUBLE) AS gini
FROM ranked GROUP BY contract, n, whole
