-- uses: wallet_days
SELECT *, sum(inflow - outflow) OVER by_date AS closing_balance, lead(block_date) OVER by_date AS next_active_date
FROM wallet_days
WINDOW by_date AS (PARTITION BY asset_symbol, wallet_address ORDER BY block_date)
