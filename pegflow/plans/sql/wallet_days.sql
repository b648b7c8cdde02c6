-- What each wallet received and sent per symbol and active day, over all history.
-- uses: account_legs
SELECT asset_symbol, wallet_address, block_date,
       coalesce(sum(inflow), 0) AS inflow, coalesce(sum(outflow), 0) AS outflow
FROM account_legs
WHERE is_wallet
GROUP BY ALL
