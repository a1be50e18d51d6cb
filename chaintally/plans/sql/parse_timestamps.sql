SELECT line_id, block_time, unix_time, month FROM json_fields
