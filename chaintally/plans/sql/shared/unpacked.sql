-- Every distinct payload of a known event, call or reply, with its `status` and its values in text form.
WITH payloads AS (
    SELECT DISTINCT 'log' AS source, entry_id, topics, data AS raw, lower(data[3:]) AS digits, params AS fields
    FROM all_logs JOIN event_by_topic ON topic0 = sig_hash
    UNION ALL
    SELECT DISTINCT 'call', entry_id, []::VARCHAR[], input, lower(input[11:]), params
    FROM raw_transactions JOIN function_by_selector ON lower(input[:10]) = sig_hash
    UNION ALL
    SELECT DISTINCT 'reply', entry_id, []::VARCHAR[], output, lower(output[3:]),
                    [{name: r.name, type: r.type, indexed: false} FOR r IN results]
    FROM contract_calls JOIN function_by_name ON function_name = entry_name),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM payloads),
heads AS (
    SELECT id, digits, place, field.type, NOT field.indexed AND field.type IN ('string', 'bytes32[]') AS dynamic,
           row_number() OVER (PARTITION BY id, field.indexed ORDER BY place) AS slot,
           IF(field.indexed, lower(topics[slot + 1][3:]), substr(digits, slot * 64 - 63, 64)) AS word
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM numbered)),
located AS (
    SELECT *, least(TRY_CAST('0x0' || ltrim(word, '0') AS UINTEGER)::BIGINT * 2, len(digits)) AS start,
           substr(digits, start + 1, 64) AS length_word,
           least(TRY_CAST('0x0' || ltrim(length_word, '0') AS UINTEGER)::BIGINT * IF(type = 'string', 2, 64),
                 len(digits)) AS size,
           substr(digits, start + 65, size) AS content
    FROM heads),
texts AS (
    SELECT id, bool_and(len(word) = 64 AND (NOT dynamic OR start + 64 + size <= len(digits))) AS fits,
           list(CASE
               WHEN dynamic AND type = 'string' THEN coalesce(array_to_string(list_transform(
                   -- One match per UTF-8 character, cut-off character or stray byte.
                   regexp_extract_all(content,
                       '(?:c[2-9a-f]|d.)[89ab].|(?:e0[ab].|ed[89].|e[1-9abcef][89ab].)(?:[89ab].)?'
                       || '|(?:f0[9ab].|f48.|f[123][89ab].)(?:[89ab].){0,2}|..'),
                   lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), ''), '')
               WHEN dynamic THEN regexp_replace(content, '(.{64})', ',0x\1', 'g')[2:]
               WHEN type = 'address' THEN '0x' || word[25:]
               WHEN type = 'bool' THEN (number <> '0')::VARCHAR
               WHEN type LIKE 'uint%' THEN number
               ELSE '0x' || word END ORDER BY place) AS items
    FROM located LEFT JOIN word_numbers USING (word) GROUP BY id)
SELECT source, entry_id, topics, raw,
       CASE WHEN source = 'log' AND len(topics) <> 1 + len([f FOR f IN fields IF f.indexed]) THEN 'topic_count'
            WHEN len([t FOR t IN topics IF regexp_full_match(t, '0x[0-9a-fA-F]{64}')]) < len(topics)
                 OR NOT regexp_full_match(coalesce(raw, ''), '0x([0-9a-fA-F]{2})*') THEN 'bad_hex'
            WHEN NOT fits THEN 'short_data'
            ELSE 'ok' END AS status,
       IF(status = 'ok', coalesce(items, []), NULL) AS items
FROM numbered LEFT JOIN texts USING (id)
