WITH every_table AS (
    SELECT network, entry_name AS event_name, arg_max(block_number, delivery_id) AS cursor_block,
           arg_max(block_hash, delivery_id) AS cursor_hash
    FROM deliveries, abi_entries WHERE abi_name = 'token' AND kind = 'event' GROUP BY ALL)
SELECT network, event_name, count(contract) AS events, count(DISTINCT contract) AS contracts,
       min(block_number) AS first_block, max(block_number) AS last_block, cursor_block, cursor_hash
FROM every_table LEFT JOIN (SELECT * FROM delivered_events WHERE standing) USING (network, event_name)
GROUP BY ALL
