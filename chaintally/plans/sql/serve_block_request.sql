WITH wanted AS (
    SELECT DISTINCT * REPLACE (lower(address) AS address) FROM raw_logs
    WHERE block_number >= 0 AND lower(address) IN (SELECT contract FROM watch_list)
      AND topics[1] IN (SELECT sig_hash FROM abi_entries WHERE abi_name = 'token' AND kind = 'event')),
blocks AS (
    SELECT block_number, arg_min(block_hash, log_index) AS block_hash,
           arg_min(block_timestamp, log_index) AS block_timestamp,
           list(struct_pack(log_index, transaction_index, transaction_hash, address, topics, data)
                ORDER BY log_index) AS logs
    FROM wanted GROUP BY block_number),
sent AS (
    SELECT block_number,
           list(struct_pack(transaction_hash, from_address, to_address, sighash)
                ORDER BY transaction_index, transaction_hash) AS transactions
    FROM (SELECT DISTINCT * FROM raw_transactions) SEMI JOIN wanted USING (block_number, transaction_hash)
    GROUP BY block_number)
SELECT blocks.*, coalesce(transactions, []) AS transactions FROM blocks LEFT JOIN sent USING (block_number)
