WITH released AS (
    SELECT own.delivery_id, min(later.delivery_id) AS released_by
    FROM deliveries own
    JOIN deliveries later ON later.network = own.network AND later.delivery_id > own.delivery_id
                         AND later.block_number - own.block_number NOT IN (1, 2)
    GROUP BY own.delivery_id HAVING arg_min(later.block_number > own.block_number, later.delivery_id))
SELECT delivery_id, log_index, network, block_number, contract,
       params[1] AS from_address, params[2] AS to_address, params[3] AS value, released_by
FROM delivered_events JOIN released USING (delivery_id) WHERE watched AND event_name = 'Transfer'
