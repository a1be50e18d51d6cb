-- One row per transfer and distinct account, with the running balance.
SELECT *, row_number() OVER so_far AS entry_no, sum(change) OVER so_far AS balance
FROM (SELECT contract, account, counterparty, block_number, log_index, seq, sum(change) AS change
      FROM legs WHERE is_account GROUP BY ALL)
WINDOW so_far AS (PARTITION BY contract, account ORDER BY seq)
