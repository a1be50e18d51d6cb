WITH saved AS (SELECT block_number FROM cursors WHERE stream_id = 'token_events'),
changes AS (
    SELECT contract, account, change, true AS old FROM legs WHERE block_number <= (SELECT * FROM saved)
    UNION ALL
    SELECT contract, unnest(params[:2]), unnest([-params[3]::BIGNUM, params[3]::BIGNUM]), false
    FROM exported_events WHERE event_name = 'Transfer' AND coalesce(block_number > (SELECT * FROM saved), true))
SELECT contract, account, coalesce((sum(change) FILTER (old))::VARCHAR, '0') AS old_balance,
       sum(change)::VARCHAR AS new_balance,
       CASE WHEN old_balance = '0' THEN 'insert' WHEN new_balance = '0' THEN 'delete'
            WHEN old_balance = new_balance THEN 'keep' ELSE 'update' END AS action
FROM changes WHERE account <> '0x' || repeat('0', 40)
GROUP BY contract, account HAVING old_balance <> '0' OR new_balance <> '0'
