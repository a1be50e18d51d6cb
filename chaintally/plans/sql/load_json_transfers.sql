SELECT line_id, field['block_number']::BIGINT AS block_number, lower(field['transaction_hash']) AS transaction_hash,
       lower(field['contract']) AS contract, field['log_index']::INT AS log_index, block_time,
       lower(field['from']) AS from_address, lower(field['to']) AS to_address,
       field['value']::BIGNUM::VARCHAR AS value, month, 1::TINYINT AS sign
FROM json_fields
WHERE block_time IS NOT NULL
  AND regexp_full_match(field['contract'] || ' ' || field['from'] || ' ' || field['to'] || ' ',
                        '(0x[0-9a-fA-F]{40} ){3}')
  AND regexp_full_match(field['transaction_hash'], '0x[0-9a-fA-F]{64}')
  AND regexp_full_match(field['block_number'] || ' ' || field['log_index'] || ' ' || field['value'], '\d+ \d+ \d+')
  AND TRY_CAST(field['block_number'] AS UINTEGER) IS NOT NULL
  AND TRY_CAST(field['log_index'] AS USMALLINT) IS NOT NULL
  AND TRY_CAST(field['value'] AS BIGNUM) < (SELECT power FROM powers_of_two WHERE bit = 256)
