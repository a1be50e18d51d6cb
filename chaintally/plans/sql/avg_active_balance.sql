SELECT * FROM active_balances
