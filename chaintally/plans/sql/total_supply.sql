SELECT contract, coalesce((sum(amount) FILTER (NOT is_account AND NOT incoming))::VARCHAR, '0') AS minted,
       coalesce((sum(amount) FILTER (NOT is_account AND incoming))::VARCHAR, '0') AS burned,
       (minted::BIGNUM - burned::BIGNUM)::VARCHAR AS supply
FROM legs GROUP BY contract
