-- uses: wallet_days
SELECT asset_symbol, net_issuance, coalesce(positive, 0) AS positive_balances,
       coalesce(negative, 0) AS negative_balances, coalesce(overdrawn, 0) AS negative_wallets,
       unattributed, unreadable_transfers
FROM (
    SELECT asset_symbol,
           coalesce(sum(amount) FILTER (is_mint), 0) - coalesce(sum(amount) FILTER (is_burn), 0) AS net_issuance,
           coalesce(sum(amount) FILTER (to_address IS NULL), 0)
               - coalesce(sum(amount) FILTER (from_address IS NULL), 0) AS unattributed,
           count(*) - count(amount) AS unreadable_transfers
    FROM tracked_history
    GROUP BY ALL
)
LEFT JOIN (
    SELECT asset_symbol, sum(balance) FILTER (balance > 0) AS positive,
           sum(balance) FILTER (balance < 0) AS negative, count(*) FILTER (balance < 0) AS overdrawn
    FROM (SELECT asset_symbol, wallet_address, sum(inflow - outflow) AS balance FROM wallet_days GROUP BY ALL)
    GROUP BY ALL
) USING (asset_symbol)
