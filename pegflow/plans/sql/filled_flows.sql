-- The flows mart as reports read it, with null figures as 0.
-- uses: stablecoin_daily_flows
SELECT block_date, asset_name, asset_symbol, issuer,
       coalesce(COLUMNS(* EXCLUDE (block_date, asset_name, asset_symbol, issuer)), 0)
FROM stablecoin_daily_flows
