-- uses: stablecoin_daily_flows
SELECT block_date, asset_name, asset_symbol, issuer,
       unnest(['quantity_transferred', 'transfer_count', 'minted_quantity', 'burned_quantity', 'net_issuance'])
           AS metric,
       unnest([coalesce(quantity_transferred, 0), transfer_count::DECIMAL(38, 18), coalesce(minted_quantity, 0),
               coalesce(burned_quantity, 0), coalesce(net_issuance, 0)]) AS metric_value
FROM stablecoin_daily_flows
