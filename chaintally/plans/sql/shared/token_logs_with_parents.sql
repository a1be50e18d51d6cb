SELECT block_number, log_index, transaction_hash, contract, entry_name AS event_name,
       tx_from IS NOT NULL AS has_transaction, tx_from, tx_to, sighash
FROM all_logs JOIN event_by_topic ON topic0 = sig_hash LEFT JOIN parents USING (block_number, transaction_hash)
WHERE delivery_id IS NULL AND abi_name = 'token'
