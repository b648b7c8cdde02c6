-- The rows of the wallet export, numbered in file order.
-- uses: stablecoin_wallet_activity
SELECT *, row_number() OVER (ORDER BY abs(net_flow) DESC NULLS LAST, transaction_count DESC,
                             asset_name NULLS FIRST, asset_symbol, issuer NULLS FIRST, wallet_address) AS row_no
FROM stablecoin_wallet_activity
QUALIFY row_no <= 100
