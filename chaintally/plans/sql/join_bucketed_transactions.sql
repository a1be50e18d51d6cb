SELECT * FROM token_logs_with_parents
