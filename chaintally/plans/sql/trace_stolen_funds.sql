WITH RECURSIVE sends AS (
    SELECT t.*, label FROM transfers t LEFT JOIN known_labels ON account = from_address
    WHERE value <> '0' AND from_address <> '0x' || repeat('0', 40) AND coalesce(label, '') NOT IN ('exchange', 'pool')),
tainted AS (
    SELECT seq, contract, to_address, block_number, log_index FROM sends WHERE label = 'thief'
    UNION
    SELECT s.seq, s.contract, s.to_address, s.block_number, s.log_index
    FROM tainted t JOIN sends s ON s.contract = t.contract AND s.from_address = t.to_address
    WHERE (s.block_number, s.log_index) > (t.block_number, t.log_index))
SELECT contract, to_address AS account, min(block_number) AS first_block, arg_min(log_index, seq) AS first_log_index,
       count(*) AS tainted_transfers
FROM tainted GROUP BY ALL
