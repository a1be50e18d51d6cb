-- Live transfers. `seq` numbers them in chain order.
SELECT *, block_time::DATE AS day, date_trunc('week', block_time)::DATE AS week,
       year(block_time) * 100 + month(block_time) AS month, value::BIGNUM AS amount,
       row_number() OVER (ORDER BY block_number, log_index, transaction_hash, contract, block_time,
                                   from_address, to_address, value) AS seq
FROM (SELECT * EXCLUDE (sign) REPLACE (make_timestamp(epoch_us(block_time)) AS block_time)
      FROM evt_transfer GROUP BY ALL HAVING sum(sign) > 0)
