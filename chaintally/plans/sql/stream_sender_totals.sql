SELECT contract, from_address AS sender, sum(sign)::BIGINT AS signed_count,
       sum(IF(sign > 0, value::BIGNUM, -value::BIGNUM))::VARCHAR AS value_sum,
       value_sum::DOUBLE / nullif(signed_count, 0) AS avg_value
FROM evt_transfer GROUP BY contract, sender HAVING signed_count <> 0 OR value_sum <> '0'
