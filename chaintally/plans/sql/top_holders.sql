SELECT contract, (row_number() OVER (PARTITION BY contract ORDER BY b.balance DESC, account))::INT AS holder_rank,
       account, b.balance::VARCHAR AS balance,
       b.balance::DOUBLE / (sum(b.balance) OVER (PARTITION BY contract))::DOUBLE AS share, label
FROM balances b LEFT JOIN known_labels USING (account)
WHERE is_account AND b.balance > '0'::BIGNUM QUALIFY holder_rank <= 20
