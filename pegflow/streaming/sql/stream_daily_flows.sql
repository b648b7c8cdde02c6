-- uses: stablecoin_daily_flows
SELECT * FROM stablecoin_daily_flows
