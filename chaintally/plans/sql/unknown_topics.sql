SELECT topic0, count(*) AS logs, count(DISTINCT contract) AS contracts, min(block_number) AS first_block,
       max(block_number) AS last_block, first(contract ORDER BY emitted DESC, contract) AS top_contract
FROM (SELECT *, count(*) OVER (PARTITION BY topic0, contract) AS emitted FROM all_logs WHERE delivery_id IS NULL)
WHERE topic0 NOT IN (SELECT sig_hash FROM event_by_topic) GROUP BY topic0
