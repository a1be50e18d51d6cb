WITH days AS (
    SELECT block_number, transaction_hash, min(block_time)::DATE AS day
    FROM exported_events WHERE event_name = 'Transfer' GROUP BY ALL),
trades AS (
    SELECT least(sold_contract, bought_contract) AS base_contract,
           greatest(sold_contract, bought_contract) AS quote_contract, day,
           IF(sold_contract < bought_contract, sold_amount, bought_amount) AS base,
           IF(sold_contract < bought_contract, bought_amount, sold_amount) AS quote,
           quote::DOUBLE / base::DOUBLE AS price, (block_number, transaction_index, transaction_hash) AS place
    FROM swaps JOIN days USING (block_number, transaction_hash)
    JOIN (SELECT DISTINCT block_number, transaction_hash, transaction_index FROM raw_transactions)
         USING (block_number, transaction_hash))
SELECT base_contract, quote_contract, day, count(*) AS trades, first(price ORDER BY place) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY place) AS close_price,
       sum(base::BIGNUM)::VARCHAR AS base_volume, sum(quote::BIGNUM)::VARCHAR AS quote_volume,
       quote_volume::DOUBLE / base_volume::DOUBLE AS avg_price
FROM trades GROUP BY base_contract, quote_contract, day
