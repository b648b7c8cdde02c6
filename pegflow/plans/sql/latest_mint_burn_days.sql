-- uses: stablecoin_daily_flows
SELECT row_number() OVER (ORDER BY block_date DESC, abs(net_issuance) DESC NULLS LAST,
                          asset_name NULLS FIRST, asset_symbol, issuer NULLS FIRST) AS rank_no,
       block_date, asset_symbol, issuer, minted_quantity, burned_quantity, net_issuance,
       mint_event_count, burn_event_count
FROM stablecoin_daily_flows
WHERE mint_event_count + burn_event_count > 0
QUALIFY rank_no <= 100
