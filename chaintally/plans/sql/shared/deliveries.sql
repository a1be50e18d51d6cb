SELECT delivery_id, network, header.number AS block_number, header.hash AS block_hash,
       make_timestamp(header.timestamp * 1000000) AS block_time, transactions, logs,
       NOT EXISTS (SELECT 1 FROM block_feed later
                   WHERE later.network = own.network AND later.delivery_id > own.delivery_id
                     AND later.header.number <= own.header.number) AS standing
FROM block_feed own
