-- uses: upload_cells
SELECT file_id, row_no, upload_id,
       max(cell) FILTER (column_name = 'asset_symbol') AS asset_symbol,
       max(cell) FILTER (column_name = 'issuer') AS issuer,
       max(cell) FILTER (column_name = 'wallet_address') AS wallet_address,
       max(number) FILTER (column_name = 'transaction_count') AS transaction_count,
       max(number) FILTER (column_name = 'gross_inflow') AS gross_inflow,
       max(number) FILTER (column_name = 'gross_outflow') AS gross_outflow,
       max(number) FILTER (column_name = 'net_flow') AS net_flow,
       max(number) FILTER (column_name = 'active_days') AS active_days,
       max(coalesce(lower(cell) IN ('true', '1'), false)) FILTER (column_name = 'is_contract') AS is_contract
FROM upload_cells
WHERE file_name = 'stablecoin_wallet_activity.csv'
GROUP BY ALL
