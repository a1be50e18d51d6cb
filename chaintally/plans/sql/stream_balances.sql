SELECT contract, account, balance::VARCHAR AS balance FROM balances WHERE is_account AND balance::VARCHAR <> '0'
