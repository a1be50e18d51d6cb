WITH calendar AS (
    SELECT contract, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM transfers GROUP BY contract),
states AS (
    SELECT contract, c.day, account,
           is_account AND coalesce(sum(change) FILTER (l.day <= c.day) > '0'::BIGNUM, false) AS today,
           is_account AND coalesce(sum(change) FILTER (l.day < c.day) > '0'::BIGNUM, false) AS yesterday
    FROM calendar c JOIN legs l USING (contract) GROUP BY contract, c.day, account, is_account)
SELECT contract, day, count(*) FILTER (today) AS holders, count(*) FILTER (today AND NOT yesterday) AS gained,
       count(*) FILTER (yesterday AND NOT today) AS lost
FROM states GROUP BY ALL
