WITH nets AS (
    SELECT block_number, transaction_hash, tx_from AS trader, contract,
           sum(IF(params[2] = tx_from, params[3], '0')::BIGNUM - IF(params[1] = tx_from, params[3], '0')::BIGNUM) AS net
    FROM exported_events JOIN parents USING (block_number, transaction_hash)
    WHERE event_name = 'Transfer' GROUP BY ALL)
SELECT block_number, transaction_hash, trader, sold.contract AS sold_contract, (-sold.net)::VARCHAR AS sold_amount,
       bought.contract AS bought_contract, bought.net::VARCHAR AS bought_amount
FROM nets sold JOIN nets bought USING (block_number, transaction_hash, trader)
WHERE sold.net < '0'::BIGNUM AND bought.net > '0'::BIGNUM
QUALIFY count(*) OVER (PARTITION BY block_number, transaction_hash) = 1
