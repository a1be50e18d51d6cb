SELECT own.delivery_id, own.network, own.block_number, own.block_hash, later.delivery_id AS superseded_by,
       own.block_number - later.block_number + 1 AS depth,
       IF(EXISTS (SELECT 1 FROM deliveries s
                  WHERE s.standing AND s.network = own.network AND s.block_number = own.block_number
                    AND s.block_hash = own.block_hash), 'replayed', 'orphaned') AS fate,
       coalesce(len(own.logs), 0)::INT AS log_count
FROM deliveries own
JOIN deliveries later ON later.network = own.network AND later.delivery_id > own.delivery_id
                     AND later.block_number <= own.block_number
QUALIFY later.delivery_id = min(later.delivery_id) OVER (PARTITION BY own.delivery_id)
