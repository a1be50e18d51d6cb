SELECT * FROM (SELECT contract, arg_max(new_owner, seq) AS owner, max(block_number) AS owner_block
               FROM live_events WHERE event_name = 'OwnershipTransferred' GROUP BY contract)
FULL JOIN (SELECT contract, arg_max(merkle_root, seq) AS merkle_root, max(block_number) AS root_block
           FROM live_events WHERE event_name = 'MerkleRootChanged' GROUP BY contract) USING (contract)
