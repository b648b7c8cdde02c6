-- uses: account_legs
SELECT asset_symbol, wallet_address, coalesce(sum(inflow), 0) - coalesce(sum(outflow), 0) AS balance,
       count(*) AS leg_count, max(block_timestamp) AS last_seen_at
FROM account_legs
WHERE is_wallet
GROUP BY ALL
