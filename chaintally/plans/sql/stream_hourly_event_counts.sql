SELECT contract, event_name, date_trunc('hour', block_time) AS hour_start, count(*) AS events,
       max(block_number) AS last_block
FROM exported_events GROUP BY ALL
