SELECT event_name, (year(block_time) * 100 + month(block_time))::INT AS month, sum(stored_rows)::BIGINT AS rows_before,
       sum(abs(net))::BIGINT AS rows_after, sum(greatest(-net, 0))::BIGINT AS cancel_rows_after,
       count(*) FILTER (net > 0) AS events_after
FROM stored_events GROUP BY ALL
