-- Received minus sent, also for the zero address.
SELECT contract, account, is_account, sum(change) AS balance FROM legs GROUP BY ALL
