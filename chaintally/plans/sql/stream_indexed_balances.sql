SELECT contract, account, sum(change)::VARCHAR AS balance
FROM (SELECT contract, unnest(params[:2]) AS account, unnest([-params[3]::BIGNUM, params[3]::BIGNUM]) AS change
      FROM delivered_events WHERE event_name = 'Transfer' AND network = 'mainnet' AND standing AND watched)
WHERE account <> '0x' || repeat('0', 40) GROUP BY ALL HAVING balance <> '0'
