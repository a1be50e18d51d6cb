SELECT contract, from_address AS sender, to_address AS receiver, count(*) AS returned, sum(amount)::VARCHAR AS volume
FROM transfers t
WHERE value <> '0' AND from_address <> to_address AND '0x' || repeat('0', 40) NOT IN (from_address, to_address)
  AND EXISTS (SELECT 1 FROM transfers back
              WHERE back.contract = t.contract AND back.value = t.value
                AND back.from_address = t.to_address AND back.to_address = t.from_address
                AND (back.block_number, back.log_index) > (t.block_number, t.log_index)
                AND date_diff('second', t.block_time, back.block_time) BETWEEN 0 AND 86400)
GROUP BY ALL
