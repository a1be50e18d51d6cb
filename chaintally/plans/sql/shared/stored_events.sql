-- Every distinct stored event of both tables, with the number of its rows and the sum of their signs.
SELECT * REPLACE (make_timestamp(epoch_us(block_time)) AS block_time),
       CASE event_name
           WHEN 'Transfer' THEN [from_address, to_address, value]
           WHEN 'Approval' THEN [owner, spender, value]
           WHEN 'Claim' THEN [claimant, amount]
           WHEN 'DelegateChanged' THEN [delegator, from_delegate, to_delegate]
           WHEN 'DelegateVotesChanged' THEN [delegate, previous_balance, new_balance]
           WHEN 'MerkleRootChanged' THEN [merkle_root]
           WHEN 'OwnershipTransferred' THEN [previous_owner, new_owner]
       END AS params
FROM (SELECT * EXCLUDE (sign), count(*) AS stored_rows, sum(sign)::BIGINT AS net
      FROM (SELECT 'Transfer' AS event_name, * FROM evt_transfer UNION ALL BY NAME SELECT * FROM evt_other)
      GROUP BY ALL)
