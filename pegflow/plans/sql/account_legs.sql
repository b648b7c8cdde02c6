-- Each tracked transfer of all history as its sender and as its receiver sees it.
-- uses: tracked_history
SELECT *, from_address AS wallet_address, coalesce(NOT is_mint, false) AS is_wallet,
       CAST(0 AS DECIMAL(38, 18)) AS inflow, amount AS outflow
FROM tracked_history
UNION ALL
SELECT *, to_address, coalesce(NOT is_burn, false), amount, 0 FROM tracked_history
