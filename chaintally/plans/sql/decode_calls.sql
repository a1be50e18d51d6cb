SELECT DISTINCT block_number, transaction_hash, to_address AS contract, entry_name AS function_name,
                status, items AS args
FROM raw_transactions JOIN unpacked ON source = 'call' AND raw = input JOIN abi_entries USING (entry_id)
