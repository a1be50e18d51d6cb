SELECT json_object('from', from_address, 'to', to_address, 'value', value, 'contract', contract,
                   'block_number', block_number, 'transaction_hash', transaction_hash,
                   'timestamp', strftime(block_time, '%Y-%m-%dT%H:%M:%S.%gZ'), 'log_index', log_index)::VARCHAR AS line,
       block_number, log_index, value
FROM transfers
