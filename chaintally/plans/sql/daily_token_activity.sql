SELECT contract, day, count(DISTINCT seq) AS transfers, (sum(amount) FILTER (incoming))::VARCHAR AS volume,
       count(DISTINCT account) FILTER (is_account AND NOT incoming) AS senders,
       count(DISTINCT account) FILTER (is_account AND incoming) AS receivers,
       coalesce((sum(amount) FILTER (NOT is_account AND NOT incoming))::VARCHAR, '0') AS minted,
       coalesce((sum(amount) FILTER (NOT is_account AND incoming))::VARCHAR, '0') AS burned,
       coalesce((sum(sum(change) FILTER (is_account)) OVER (PARTITION BY contract ORDER BY day))::VARCHAR,
                '0') AS supply
FROM legs GROUP BY contract, day
