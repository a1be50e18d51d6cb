-- Each live transfer from both sides.
SELECT *, account <> '0x' || repeat('0', 40) AS is_account
FROM (SELECT *, from_address AS account, to_address AS counterparty, false AS incoming, -amount AS change FROM transfers
      UNION ALL
      SELECT *, to_address, from_address, true, amount FROM transfers)
