WITH feed AS (SELECT * FROM deliveries WHERE network = 'mainnet'),
orphans AS (SELECT delivery_id FROM feed WHERE block_hash NOT IN (SELECT block_hash FROM feed WHERE standing)),
phases AS (
    SELECT 'rewound' AS phase, coalesce((SELECT quantile_disc(delivery_id, 0.5) FROM orphans), min(delivery_id)) AS mark
    FROM feed
    UNION ALL
    SELECT 'resumed', max(delivery_id) FROM feed)
SELECT phase, event_name, e.block_number, transaction_hash, contract, log_index, params, 1::BIGINT AS net_sign,
       (SELECT block_hash FROM feed WHERE feed.delivery_id = mark) AS cursor_hash
FROM delivered_events e JOIN phases ON e.delivery_id <= mark
WHERE network = 'mainnet' AND NOT EXISTS (
    SELECT 1 FROM feed later
    WHERE later.delivery_id > e.delivery_id AND later.delivery_id <= mark AND later.block_number <= e.block_number)
