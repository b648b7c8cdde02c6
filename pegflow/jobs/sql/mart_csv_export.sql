-- uses: daily_network_activity, stablecoin_daily_flows, stablecoin_network_share, exported_wallets
SELECT file_name, row_no, block_date, nullif(asset_name, '') AS asset_name,
       nullif(asset_symbol, '') AS asset_symbol, nullif(wallet_address, '') AS wallet_address, main_amount
FROM (
    SELECT 'daily_network_activity.csv' AS file_name, row_number() OVER (ORDER BY block_date DESC) AS row_no,
           block_date, total_gas_paid_eth AS main_amount
    FROM daily_network_activity
    UNION ALL BY NAME
    SELECT 'stablecoin_daily_flows.csv' AS file_name,
           row_number() OVER (ORDER BY block_date DESC, asset_symbol, asset_name NULLS FIRST, issuer NULLS FIRST)
               AS row_no,
           block_date, asset_name, asset_symbol, quantity_transferred AS main_amount
    FROM stablecoin_daily_flows
    UNION ALL BY NAME
    SELECT 'stablecoin_network_share.csv' AS file_name, row_number() OVER (ORDER BY block_date DESC) AS row_no,
           block_date, stablecoin_quantity_transferred AS main_amount
    FROM stablecoin_network_share
    UNION ALL BY NAME
    SELECT 'stablecoin_wallet_activity.csv' AS file_name, row_no, asset_name, asset_symbol, wallet_address,
           net_flow AS main_amount
    FROM exported_wallets
)
