WITH asked AS (
    SELECT call_id, function_name, lower(contract) AS contract, lower(args[1]) AS account, block_number,
           number AS node_value
    FROM contract_calls JOIN word_numbers ON word = lower(output[3:66])
    WHERE regexp_full_match(output, '0x([0-9a-fA-F]{2})*')
      AND (function_name = 'totalSupply' AND coalesce(len(args), 0) = 0
           OR function_name IN ('balanceOf', 'getVotes') AND len(args) = 1
              AND regexp_full_match(args[1], '0x[0-9a-fA-F]{40}'))),
answers AS (
    SELECT call_id, sum(change)::VARCHAR AS answer FROM asked q JOIN legs l USING (contract)
    WHERE l.block_number <= q.block_number AND is_account
      AND (function_name = 'totalSupply' OR function_name = 'balanceOf' AND l.account = q.account)
    GROUP BY call_id
    UNION ALL
    SELECT call_id, arg_max(new_balance, seq) FROM asked q JOIN live_events e USING (contract)
    WHERE e.block_number <= q.block_number AND function_name = 'getVotes' AND event_name = 'DelegateVotesChanged'
      AND e.delegate = q.account
    GROUP BY call_id)
SELECT call_id, function_name, node_value, coalesce(answer, '0') AS indexed_value, node_value = indexed_value AS agrees
FROM asked LEFT JOIN answers USING (call_id)
