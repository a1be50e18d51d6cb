SELECT a.contract, spender, count(*) AS owners, count(*) FILTER (unlimited) AS unlimited_owners,
       sum(least(value::BIGNUM, greatest(balance, '0'::BIGNUM)))::VARCHAR AS exposure
FROM latest_approvals a LEFT JOIN balances b ON b.contract = a.contract AND b.account = a.owner
WHERE value <> '0' GROUP BY ALL
