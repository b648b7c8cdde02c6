-- uses: wallet_days
SELECT asset_symbol, day AS block_date,
       count(DISTINCT wallet_address) FILTER (active_on = day) AS active_1d,
       count(DISTINCT wallet_address) FILTER (active_on BETWEEN day - 6 AND day) AS active_7d,
       count(DISTINCT wallet_address) FILTER (active_on BETWEEN day - 29 AND day) AS active_30d,
       count(DISTINCT wallet_address) FILTER (first_on = day) AS new_wallets
FROM (
    SELECT asset_symbol, DATE '2025-03-01' + unnest(range(31))::INTEGER AS day
    FROM (SELECT DISTINCT asset_symbol FROM tracked_history)
)
LEFT JOIN (
    SELECT asset_symbol, wallet_address, block_date AS active_on,
           min(block_date) OVER (PARTITION BY asset_symbol, wallet_address) AS first_on
    FROM wallet_days
) USING (asset_symbol)
GROUP BY asset_symbol, day
