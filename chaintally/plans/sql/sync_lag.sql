SELECT stream_id, block_number AS cursor_block,
       (SELECT count(DISTINCT (l.block_number, l.log_index)) FROM raw_logs l
        WHERE l.block_number > c.block_number) AS logs_behind,
       (SELECT count(DISTINCT l.block_number) FROM raw_logs l WHERE l.block_number > c.block_number) AS blocks_behind,
       (SELECT count(*) FROM live_events WHERE epoch(block_time) > nullif(c.block_timestamp, 0)) AS events_past_cursor
FROM cursors c
