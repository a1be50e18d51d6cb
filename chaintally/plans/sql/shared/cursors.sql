SELECT * FROM sync_status QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY commit_seq DESC) = 1
