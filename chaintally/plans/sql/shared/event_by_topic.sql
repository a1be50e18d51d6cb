SELECT * FROM abi_entries WHERE kind = 'event' QUALIFY entry_id = min(entry_id) OVER (PARTITION BY sig_hash)
