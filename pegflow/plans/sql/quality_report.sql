-- uses: stage_blocks, stage_transactions, stablecoin_daily_flows, stablecoin_network_share, stablecoin_wallet_activity
WITH columns(relation_name, column_name, is_key, cells) AS (
    SELECT 'monitored_assets', 'contract_address', true, list(contract_address) FROM monitored_assets
    UNION ALL SELECT 'monitored_assets', 'asset_symbol', false, list(asset_symbol) FROM monitored_assets
    UNION ALL SELECT 'staged_assets', 'contract_address', true, list(lower(contract_address)) FROM monitored_assets
    UNION ALL SELECT 'staged_blocks', 'block_number', true, list(block_number::VARCHAR) FROM stage_blocks
    UNION ALL SELECT 'staged_transactions', 'transaction_hash', true, list(transaction_hash) FROM stage_transactions
    UNION ALL SELECT 'staged_receipts', 'transaction_hash', true, list(transaction_hash) FROM chain_receipts
    UNION ALL SELECT 'daily_network_activity', 'block_date', true, list(block_date::VARCHAR)
              FROM daily_network_activity
    UNION ALL SELECT 'stablecoin_network_share', 'block_date', true, list(block_date::VARCHAR)
              FROM stablecoin_network_share
    UNION ALL SELECT 'stablecoin_daily_flows', 'block_date', false, list(block_date::VARCHAR)
              FROM stablecoin_daily_flows
    UNION ALL SELECT 'stablecoin_daily_flows', 'asset_symbol', false, list(asset_symbol) FROM stablecoin_daily_flows
    UNION ALL SELECT 'stablecoin_wallet_activity', 'wallet_address', false, list(wallet_address)
              FROM stablecoin_wallet_activity
    UNION ALL SELECT 'stablecoin_wallet_activity', 'asset_symbol', false, list(asset_symbol)
              FROM stablecoin_wallet_activity
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT relation_name, column_name, 'not_null' AS check_name,
           (SELECT count(*) FROM unnest(cells) AS u(cell) WHERE cell IS NULL) AS failures
    FROM columns
    UNION ALL
    SELECT relation_name, column_name, 'unique',
           (SELECT count(*) FROM (SELECT cell FROM unnest(cells) AS u(cell) GROUP BY cell HAVING count(cell) > 1))
    FROM columns
    WHERE is_key
)
