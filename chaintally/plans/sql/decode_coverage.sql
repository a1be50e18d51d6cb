WITH received AS (SELECT lower(address) AS contract, count(*) AS input_rows FROM raw_logs GROUP BY 1),
outcomes AS (SELECT block_number, log_index, status FROM matched_logs WHERE delivery_id IS NULL)
SELECT contract, watched, input_rows, input_rows - count(*) AS repeats, count(*) FILTER (status IS NULL) AS ignored,
       count(*) FILTER (status = 'ok') AS decoded, count(*) FILTER (status <> 'ok') AS rejected
FROM all_logs JOIN received USING (contract) LEFT JOIN outcomes USING (block_number, log_index)
WHERE delivery_id IS NULL GROUP BY contract, watched, input_rows
