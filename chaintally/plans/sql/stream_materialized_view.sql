SELECT contract, make_timestamp(epoch_us(block_time))::DATE AS day, sum(sign)::BIGINT AS signed_count,
       sum(IF(sign > 0, value::BIGNUM, -value::BIGNUM))::VARCHAR AS signed_sum,
       signed_sum::DOUBLE / nullif(signed_count, 0) AS avg_value
FROM evt_transfer GROUP BY contract, day HAVING signed_count <> 0 OR signed_sum <> '0'
