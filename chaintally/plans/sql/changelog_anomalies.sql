SELECT block_number, log_index, count(*) FILTER (net > 0) AS positive, count(*) FILTER (net > 1) AS doubled,
       count(*) FILTER (net < 0) AS overcancelled
FROM stored_events GROUP BY ALL HAVING positive > 1 OR doubled > 0 OR overcancelled > 0
