WITH placed AS (
    SELECT delivery_id, unnest(logs).logIndex AS log_index, generate_subscripts(logs, 1) AS place FROM block_feed),
per_event AS (
    SELECT delivery_id, event_name,
           list(struct_pack(log_index, contract, transaction_hash, params) ORDER BY place) AS items
    FROM delivered_events JOIN placed USING (delivery_id, log_index) WHERE watched GROUP BY ALL),
per_delivery AS (SELECT delivery_id, map(list(event_name), list(items)) AS found FROM per_event GROUP BY ALL)
SELECT delivery_id, block_number, block_time,
       coalesce(found['Approval'], []) AS approval,
       coalesce(found['Claim'], []) AS claim,
       coalesce(found['DelegateChanged'], []) AS delegate_changed,
       coalesce(found['DelegateVotesChanged'], []) AS delegate_votes_changed,
       coalesce(found['MerkleRootChanged'], []) AS merkle_root_changed,
       coalesce(found['OwnershipTransferred'], []) AS ownership_transferred,
       coalesce(found['Transfer'], []) AS transfer
FROM deliveries LEFT JOIN per_delivery USING (delivery_id)
