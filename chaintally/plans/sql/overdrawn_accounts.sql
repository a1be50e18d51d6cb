SELECT contract, account, arg_min(block_number, seq) FILTER (balance < '0'::BIGNUM) AS first_block,
       arg_min(log_index, seq) FILTER (balance < '0'::BIGNUM) AS first_log_index,
       min(balance)::VARCHAR AS lowest_balance, arg_max(balance::VARCHAR, seq) AS final_balance
FROM entries GROUP BY ALL HAVING first_block IS NOT NULL
