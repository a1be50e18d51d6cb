SELECT DISTINCT block_number, transaction_hash, from_address AS tx_from, to_address AS tx_to, sighash
FROM raw_transactions
