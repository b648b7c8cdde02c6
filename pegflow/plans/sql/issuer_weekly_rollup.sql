-- Every transfer has two legs, of which only the sender's has an outflow.
-- uses: account_legs
SELECT date_trunc('week', block_date)::DATE AS week_start,
       ['asset', 'issuer', NULL, 'total'][grouping(issuer, asset_symbol) + 1] AS rollup_level, issuer, asset_symbol,
       count(*) // 2 AS transfer_count, count(DISTINCT transaction_hash) AS transaction_count,
       count(DISTINCT wallet_address) FILTER (is_wallet) AS active_wallet_count,
       coalesce(sum(outflow), 0) AS volume,
       coalesce(sum(outflow) FILTER (is_mint), 0) - coalesce(sum(outflow) FILTER (is_burn), 0) AS net_issuance
FROM account_legs
WHERE block_date >= DATE '2025-03-01'
GROUP BY week_start, ROLLUP (issuer, asset_symbol)
