SELECT line_id, member.key AS raw_key, member.id AS place,
       regexp_replace(lower(regexp_replace(raw_key, '([A-Z])', '_\1', 'g')), '^_', '') AS column_name,
       IF(member.type = 'VARCHAR', member.value ->> '$', member.value::VARCHAR) AS text
FROM (SELECT line_id, IF(try(json_type(payload)) = 'OBJECT', payload, '{}') AS object FROM json_transfers),
     json_each(object) member
