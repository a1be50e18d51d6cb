WITH followed AS (SELECT * FROM deliveries WHERE network = 'mainnet' AND block_number >= 25000000),
final AS (
    SELECT delivery_id FROM followed own WHERE NOT EXISTS (
        SELECT 1 FROM followed later WHERE later.delivery_id > own.delivery_id AND later.block_number <= own.block_number))
SELECT event_name, block_number, transaction_hash, contract, log_index, block_time, params, 1::BIGINT AS net_sign
FROM (SELECT * FROM exported_events WHERE block_number < 25000000
      UNION ALL
      SELECT * FROM delivered_events WHERE delivery_id IN (SELECT delivery_id FROM final))
WHERE watched
