SELECT block_number, transaction_hash, contract, log_index, block_time, from_address, to_address, value FROM transfers
