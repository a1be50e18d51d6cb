WITH stored AS (SELECT event_name, block_number, transaction_hash, contract, log_index, block_time, params
                FROM live_events),
logged AS (SELECT event_name, block_number, transaction_hash, contract, log_index, block_time, params
           FROM exported_events)
SELECT * FROM (SELECT 'missing' AS problem, * FROM (SELECT * FROM logged EXCEPT SELECT * FROM stored)
               UNION ALL
               SELECT 'extra', * FROM (SELECT * FROM stored EXCEPT SELECT * FROM logged))
WHERE block_number BETWEEN (SELECT min(block_number) FROM raw_logs) AND (SELECT max(block_number) FROM stored_events)
