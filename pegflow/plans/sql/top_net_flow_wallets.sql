-- uses: stablecoin_wallet_activity
SELECT row_number() OVER (ORDER BY abs(net_flow) DESC NULLS LAST,
                          asset_name NULLS FIRST, asset_symbol, issuer NULLS FIRST, wallet_address) AS rank_no,
       asset_symbol, wallet_address, issuer, gross_inflow, gross_outflow, net_flow, transaction_count, is_contract
FROM stablecoin_wallet_activity
QUALIFY rank_no <= 50
