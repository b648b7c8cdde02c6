-- uses: account_legs, transaction_history
WITH nets AS (
    SELECT block_date, transaction_hash, wallet_address, asset_symbol,
           coalesce(sum(inflow), 0) - coalesce(sum(outflow), 0) AS net
    FROM account_legs
    JOIN (
        SELECT transaction_hash, min(from_address) AS wallet_address FROM transaction_history GROUP BY ALL
    ) USING (transaction_hash, wallet_address)
    WHERE block_date >= DATE '2025-03-01'
    GROUP BY ALL
), swaps AS (
    SELECT block_date, transaction_hash, wallet_address, arg_min(asset_symbol, net) AS sold_symbol,
           arg_max(asset_symbol, net) AS bought_symbol, -min(net) AS sold, max(net) AS bought
    FROM nets
    GROUP BY block_date, transaction_hash, wallet_address
    HAVING count(*) FILTER (net < 0) = 1 AND count(*) FILTER (net > 0) = 1
)
SELECT block_date, sold_symbol, bought_symbol, count(*) AS swap_count,
       count(DISTINCT wallet_address) AS trader_count, sum(sold) AS sold_amount, sum(bought) AS bought_amount,
       sum(bought)::DOUBLE / sum(sold)::DOUBLE AS implied_rate
FROM swaps
GROUP BY ALL
