-- uses: upload_cells
WITH metrics(file_name, column_name) AS (
    SELECT 'daily_network_activity.csv',
           unnest(['block_count', 'transaction_count', 'active_senders', 'active_receivers',
                   'successful_transaction_count', 'total_gas_used', 'total_gas_paid_eth', 'avg_base_fee_gwei'])
    UNION ALL
    SELECT 'stablecoin_daily_flows.csv',
           unnest(['transfer_count', 'transaction_count', 'active_wallet_count', 'quantity_transferred',
                   'minted_quantity', 'burned_quantity', 'net_issuance', 'mint_event_count', 'burn_event_count'])
    UNION ALL
    SELECT 'stablecoin_network_share.csv',
           unnest(['stablecoin_transfer_count', 'stablecoin_transaction_count', 'stablecoin_active_wallet_count',
                   'stablecoin_quantity_transferred', 'network_transaction_count', 'share_of_network_transactions'])
), row_keys AS (
    SELECT file_id, row_no,
           max(TRY_CAST(cell AS DATE)) FILTER (column_name = 'block_date' AND cell NOT LIKE '0000%'
                                               AND regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS block_date,
           max(cell) FILTER (column_name = 'asset_symbol') AS asset_symbol
    FROM upload_cells
    GROUP BY ALL
)
SELECT file_id, row_no, column_name AS metric, upload_id, block_date, asset_symbol, number AS metric_value
FROM upload_cells JOIN metrics USING (file_name, column_name) JOIN row_keys USING (file_id, row_no)
