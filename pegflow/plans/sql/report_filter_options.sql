-- uses: stablecoin_daily_flows, stablecoin_network_share, stablecoin_wallet_activity
SELECT min(block_date) AS first_date, max(block_date) AS last_date,
       (SELECT max(block_date) FROM stablecoin_network_share) AS latest_day,
       coalesce(list_sort(list(DISTINCT asset_symbol)), []) AS asset_symbols,
       if(EXISTS (FROM daily_network_activity), [], ['daily_network_activity'])
           || if(EXISTS (FROM stablecoin_daily_flows), [], ['stablecoin_daily_flows'])
           || if(EXISTS (FROM stablecoin_network_share), [], ['stablecoin_network_share'])
           || if(EXISTS (FROM stablecoin_wallet_activity), [], ['stablecoin_wallet_activity']) AS empty_marts
FROM stablecoin_daily_flows
