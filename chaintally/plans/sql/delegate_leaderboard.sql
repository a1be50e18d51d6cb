SELECT contract, delegate, votes,
       row_number() OVER (PARTITION BY contract ORDER BY votes::BIGNUM DESC, delegate) AS vote_rank,
       votes::DOUBLE / sum(votes::DOUBLE) OVER (PARTITION BY contract) AS share,
       (SELECT count(*) FROM latest_delegates d WHERE d.contract = v.contract AND d.delegate = v.delegate) AS delegators
FROM latest_votes v WHERE votes <> '0'
