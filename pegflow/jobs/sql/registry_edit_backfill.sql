-- uses: edited_registry as asset_registry, stablecoin_daily_flows
SELECT * FROM stablecoin_daily_flows
