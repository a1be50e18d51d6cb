SELECT * FROM block_records
