WITH spends AS (
    SELECT e.block_number, min(log_index) AS log_index, e.transaction_hash, contract, items[1] AS owner,
           t.from_address AS spender, items[3] AS amount
    FROM raw_transactions t
    JOIN unpacked ON source = 'call' AND raw = input
    JOIN abi_entries a ON a.entry_id = unpacked.entry_id AND entry_name = 'transferFrom'
    JOIN exported_events e ON e.block_number = t.block_number AND e.transaction_hash = t.transaction_hash
                          AND event_name = 'Transfer' AND contract = t.to_address AND e.params = items
    GROUP BY ALL),
approvals AS (
    SELECT block_number, log_index, transaction_hash, contract, params[1] AS owner, params[2] AS spender,
           params[3] AS amount
    FROM exported_events WHERE event_name = 'Approval'),
steps AS (
    SELECT spends.*, 'spend' AS kind, arg_max(echo.amount, echo.log_index) AS reported
    FROM spends LEFT JOIN approvals echo USING (block_number, transaction_hash, contract, owner, spender) GROUP BY ALL
    UNION ALL
    SELECT *, 'grant', NULL
    FROM approvals ANTI JOIN spends USING (block_number, transaction_hash, contract, owner, spender)),
numbered AS (
    SELECT *, count_if(kind = 'grant') OVER so_far AS grants, lead(kind) OVER so_far IS NULL AS is_current
    FROM steps WINDOW so_far AS (PARTITION BY contract, owner, spender ORDER BY block_number, log_index))
SELECT block_number, log_index, contract, owner, spender, kind, amount,
       CASE WHEN grants = 0 THEN NULL
            WHEN first(amount) OVER since_grant = (SELECT sum(power)::VARCHAR FROM powers_of_two WHERE bit < 256)
                THEN first(amount) OVER since_grant
            ELSE (sum(IF(kind = 'grant', amount::BIGNUM, -amount::BIGNUM)) OVER since_grant)::VARCHAR END AS allowance,
       reported, is_current
FROM numbered WINDOW since_grant AS (PARTITION BY contract, owner, spender, grants ORDER BY block_number, log_index)
