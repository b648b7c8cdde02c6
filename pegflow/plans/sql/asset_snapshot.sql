-- uses: filled_flows
SELECT asset_name, asset_symbol, issuer, block_date, quantity_transferred, net_issuance, minted_quantity,
       burned_quantity, active_wallet_count, transfer_count,
       coalesce(avg(active_wallet_count) OVER (newest_first ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING), 0)
           AS prior_mean_active_wallets
FROM filled_flows
WINDOW newest_first AS (PARTITION BY asset_name, asset_symbol, issuer ORDER BY block_date DESC)
QUALIFY row_number() OVER newest_first = 1
