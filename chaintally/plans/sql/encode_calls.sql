WITH asked AS (
    SELECT call_id, coalesce(args, []) AS args, sig_hash, params
    FROM contract_calls LEFT JOIN function_by_name ON function_name = entry_name),
given AS (
    SELECT call_id, len(params) AS arity, generate_subscripts(params, 1) AS place, unnest(params).type AS type,
           unnest(args) AS arg
    FROM asked WHERE len(args) = len(params)),
checked AS (
    SELECT given.*, IF(regexp_full_match(arg, '\d+'), arg, '0')::BIGNUM AS number,
           coalesce(CASE type
               WHEN 'address' THEN regexp_full_match(arg, '0x[0-9a-fA-F]{40}')
               WHEN 'bytes32' THEN regexp_full_match(arg, '0x[0-9a-fA-F]{64}')
               WHEN 'bytes32[]' THEN arg = '' OR regexp_full_match(arg || ',', '(0x[0-9a-fA-F]{64},)+')
               WHEN 'bool' THEN arg IN ('true', 'false')
               WHEN 'string' THEN arg IS NOT NULL
               ELSE regexp_full_match(arg, '\d+') AND number < power END, false) AS good,
           CASE type
               WHEN 'string' THEN printf('%064x', strlen(arg)) || hex(arg) || repeat('00', 31 - (strlen(arg) + 31) % 32)
               WHEN 'bytes32[]' THEN printf('%064x', (len(arg) + 1) // 67) || regexp_replace(arg, ',?0x', '', 'g')
               ELSE '' END AS tail
    FROM given LEFT JOIN powers_of_two ON type = 'uint' || bit),
encoded AS (
    SELECT *, CASE
        WHEN tail <> '' THEN printf('%064x', (32 * arity + (sum(len(tail)) OVER so_far - len(tail)) // 2)::BIGINT)
        WHEN type = 'bool' THEN printf('%064x', (arg = 'true')::INT)
        -- Take away each power of two that fits, and note the bits.
        WHEN type LIKE 'uint%' THEN hex(list_reduce(
            [{rest: number, bits: ''}]
                || (SELECT list({rest: power, bits: ''} ORDER BY bit DESC) FROM powers_of_two WHERE bit < 256),
            lambda n, p: IF(n.rest >= p.rest, {rest: n.rest - p.rest, bits: n.bits || '1'},
                                              {rest: n.rest, bits: n.bits || '0'})).bits::BITSTRING::BLOB)
        ELSE lpad(arg[3:], 64, '0') END AS head
    FROM checked WINDOW so_far AS (PARTITION BY call_id ORDER BY place)),
joined AS (
    SELECT call_id, bool_and(good) AS good,
           lower(string_agg(head, '' ORDER BY place) || string_agg(tail, '' ORDER BY place)) AS packed
    FROM encoded GROUP BY call_id)
SELECT call_id,
       CASE WHEN sig_hash IS NULL THEN 'unknown_function' WHEN len(args) <> len(params) THEN 'arg_count'
            WHEN NOT good THEN 'bad_value' ELSE 'ok' END AS status,
       IF(status = 'ok', concat(sig_hash, packed), NULL) AS input
FROM asked LEFT JOIN joined USING (call_id)
