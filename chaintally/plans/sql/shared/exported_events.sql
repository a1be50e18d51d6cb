-- The decodable token events of the flat export.
SELECT * FROM matched_logs WHERE delivery_id IS NULL AND abi_name = 'token' AND status = 'ok'
