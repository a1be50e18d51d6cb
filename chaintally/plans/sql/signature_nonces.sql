WITH signed_calls AS (
    SELECT DISTINCT block_number, transaction_hash, to_address AS contract, entry_name,
           IF(entry_name = 'delegateBySig', items[2], NULL) AS nonce
    FROM raw_transactions JOIN unpacked ON source = 'call' AND raw = input JOIN abi_entries USING (entry_id)
    WHERE abi_name = 'token'),
uses AS (
    SELECT contract, e.params[1] AS account, block_number, transaction_hash, nonce, min(log_index) AS log_index
    FROM exported_events e JOIN signed_calls USING (block_number, transaction_hash, contract)
    WHERE (entry_name, event_name) IN (('permit', 'Approval'), ('delegateBySig', 'DelegateChanged')) GROUP BY ALL),
anchors AS (
    SELECT * FROM (
        SELECT contract, account, block_number, log_index, nonce::BIGNUM + '1'::BIGNUM AS nonce
        FROM uses WHERE nonce IS NOT NULL
        UNION ALL
        SELECT lower(contract), lower(args[1]), block_number, 2147483647, items[1]::BIGNUM
        FROM contract_calls JOIN function_by_name f ON function_name = entry_name
        JOIN unpacked u ON source = 'reply' AND u.entry_id = f.entry_id AND raw = output
        WHERE function_name = 'nonces' AND status = 'ok' AND len(args) = 1
          AND regexp_full_match(args[1], '0x[0-9a-fA-F]{40}'))
    QUALIFY row_number() OVER (PARTITION BY contract, account ORDER BY block_number DESC, log_index DESC, nonce DESC) = 1),
counted AS (
    SELECT contract, account, a.nonce::VARCHAR AS nonce, a.block_number AS anchor_block,
           count(u.log_index) FILTER (a.nonce IS NULL OR (u.block_number, u.log_index) > (a.block_number, a.log_index))
               AS later_uses
    FROM uses u FULL JOIN anchors a USING (contract, account) GROUP BY ALL)
SELECT contract, account, (coalesce(nonce, '0')::BIGNUM + later_uses::BIGNUM)::VARCHAR AS min_nonce,
       anchor_block, later_uses
FROM counted
