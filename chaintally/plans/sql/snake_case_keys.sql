SELECT raw_key, column_name, count(DISTINCT line_id) AS lines FROM json_members GROUP BY ALL
