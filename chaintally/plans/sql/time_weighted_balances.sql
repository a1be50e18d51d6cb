WITH stretches AS (
    SELECT contract, account, sum(sum(change)) OVER so_far AS balance,
           date_diff('second', greatest(block_time, TIMESTAMP '2024-02-01'),
                     least(lead(block_time) OVER so_far, TIMESTAMP '2024-03-01')) AS seconds
    FROM legs WHERE is_account GROUP BY contract, account, block_time
    WINDOW so_far AS (PARTITION BY contract, account ORDER BY block_time))
SELECT contract, account, sum(seconds)::BIGINT AS held_seconds, sum(balance::DOUBLE * seconds) / 2505600 AS avg_balance
FROM stretches WHERE seconds > 0 AND balance > '0'::BIGNUM GROUP BY ALL
