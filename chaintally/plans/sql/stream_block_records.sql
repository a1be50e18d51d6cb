SELECT * FROM block_records WHERE delivery_id IN (SELECT delivery_id FROM block_feed WHERE network = 'mainnet')
