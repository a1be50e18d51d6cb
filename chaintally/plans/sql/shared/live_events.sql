-- Live stored events of all kinds. `seq` numbers them in chain order.
SELECT *, row_number() OVER (ORDER BY block_number, log_index, transaction_hash, contract, block_time, params) AS seq
FROM stored_events
WHERE net > 0 AND list_count(params) = len(params)
