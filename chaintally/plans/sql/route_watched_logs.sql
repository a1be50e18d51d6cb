SELECT block_number, transaction_hash, contract, log_index, block_time, entry_name AS event_name
FROM all_logs JOIN event_by_topic ON topic0 = sig_hash WHERE delivery_id IS NULL AND watched AND abi_name = 'token'
