-- Every line with its values by column name, and its time if that can be read.
WITH lines AS (
    SELECT line_id, map(list(column_name), list(text)) AS field
    FROM (SELECT line_id, column_name, last(text ORDER BY place) AS text FROM json_members GROUP BY ALL)
    GROUP BY line_id)
SELECT line_id, field, field['timestamp'] AS written,
       CASE WHEN regexp_full_match(written, '\d{9,10}') THEN written::BIGINT
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN epoch(try_strptime(
                written[:10] || written[12:19]
                    || coalesce(nullif(regexp_extract(written, '[+-]\d\d:\d\d$'), ''), '+00'),
                '%Y-%m-%d%H:%M:%S%z'))::BIGINT END AS unix_time,
       make_timestamp(unix_time * 1000000) AS block_time, (year(block_time) * 100 + month(block_time))::INT AS month
FROM json_transfers LEFT JOIN lines USING (line_id)
