SELECT event_name, block_number, transaction_hash, contract, log_index, block_time, month,
       p['from'] AS from_address, p['to'] AS to_address, p['value'] AS value, p['owner'] AS owner,
       p['spender'] AS spender, p['claimant'] AS claimant, p['amount'] AS amount, p['delegator'] AS delegator,
       p['fromDelegate'] AS from_delegate, p['toDelegate'] AS to_delegate, p['delegate'] AS delegate,
       p['previousBalance'] AS previous_balance, p['newBalance'] AS new_balance, p['merkleRoot'] AS merkle_root,
       p['previousOwner'] AS previous_owner, p['newOwner'] AS new_owner, 1::TINYINT AS sign
FROM (SELECT *, map([f.name FOR f IN fields], params) AS p FROM exported_events)
