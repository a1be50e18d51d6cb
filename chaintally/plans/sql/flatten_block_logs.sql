SELECT l.delivery_id, log.logIndex AS log_index, network, block_number, block_hash, block_time,
       log.transactionIndex AS transaction_index, log.transactionHash AS transaction_hash,
       lower(log.address) AS contract, log.topics[1] AS topic0, log.topics, log.data,
       tx."from" AS tx_from, tx."to" AS tx_to, tx.sighash
FROM (SELECT *, unnest(logs) AS log FROM deliveries) l
LEFT JOIN (SELECT delivery_id, unnest(transactions) AS tx FROM block_feed) t
       ON l.delivery_id = t.delivery_id AND log.transactionHash = tx.hash
