-- The decodable token events of every delivery.
SELECT * FROM matched_logs WHERE delivery_id IS NOT NULL AND abi_name = 'token' AND status = 'ok'
