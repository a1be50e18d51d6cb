-- The distinct exported logs, which have no `delivery_id`, and the logs of every delivery.
SELECT *, topics[1] AS topic0, contract IN (SELECT contract FROM watch_list) AS watched,
       (year(block_time) * 100 + month(block_time))::INT AS month
FROM (SELECT DISTINCT block_number, transaction_hash, lower(address) AS contract, log_index,
                      make_timestamp(block_timestamp * 1000000) AS block_time, topics, data
      FROM raw_logs
      UNION ALL BY NAME
      SELECT delivery_id, network, standing, block_number, log.transactionHash AS transaction_hash,
             lower(log.address) AS contract, log.logIndex AS log_index, block_time, log.topics, log.data
      FROM (SELECT *, unnest(logs) AS log FROM deliveries))
