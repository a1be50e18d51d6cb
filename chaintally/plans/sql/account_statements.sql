SELECT contract, account, entry_no, block_number, log_index, counterparty, change::VARCHAR AS change,
       balance::VARCHAR AS balance
FROM entries
