SELECT block_number, log_index, position::INT AS position, number AS value
FROM (SELECT DISTINCT block_number, log_index, data, unnest(range((len(data) - 2) // 64)) AS position
      FROM raw_logs WHERE regexp_full_match(data, '0x([0-9a-fA-F]{2})*'))
JOIN word_numbers ON word = lower(substr(data, 3 + 64 * position, 64))
