-- The decimal text of every well-formed word in logs, call input and replies, as a sum of place values.
WITH place_values AS (
    SELECT 64 - bit // 4 AS place, printf('%x', digit) AS digit, sum(power) AS worth
    FROM powers_of_two, range(16) digits (digit) WHERE (digit >> bit % 4) & 1 = 1 GROUP BY 1, 2),
seen AS (
    SELECT DISTINCT unnest(regexp_extract_all(lower(digits), '[0-9a-f]{64}')) AS word
    FROM (SELECT data[3:] FROM all_logs UNION SELECT unnest(topics)[3:] FROM all_logs
          UNION SELECT input[11:] FROM raw_transactions UNION SELECT output[3:] FROM contract_calls) texts (digits))
SELECT word, coalesce(sum(worth)::VARCHAR, '0') AS number
FROM (SELECT word, place, word[place] AS digit FROM seen, range(1, 65) places (place))
LEFT JOIN place_values USING (place, digit)
GROUP BY word
