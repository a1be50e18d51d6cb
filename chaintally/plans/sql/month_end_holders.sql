WITH calendar AS (
    SELECT DISTINCT (year(day) * 100 + month(day))::INT AS month
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM transfers))
SELECT calendar.month, contract, account, sum(change)::VARCHAR AS balance
FROM calendar JOIN legs ON legs.month <= calendar.month
WHERE is_account GROUP BY ALL HAVING sum(change) > '0'::BIGNUM
