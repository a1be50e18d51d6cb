SELECT delivery_id, block_number, block_hash, block_time, coalesce(len(transactions), 0)::INT AS transaction_count,
       coalesce(len(logs), 0)::INT AS log_count
FROM deliveries WHERE network = 'mainnet' AND block_number >= 25000000
