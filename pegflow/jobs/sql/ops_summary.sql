-- uses: daily_network_activity, stablecoin_daily_flows, stablecoin_network_share, exported_wallets
WITH network AS (
    SELECT max(block_date) AS network_day,
           list(transaction_count::DOUBLE ORDER BY block_date DESC) AS counts,
           list(coalesce(total_gas_paid_eth, 0)::DOUBLE ORDER BY block_date DESC) AS fees
    FROM daily_network_activity
), share AS (
    SELECT max(block_date) AS share_day,
           list(coalesce(share_of_network_transactions, 0) ORDER BY block_date DESC) AS shares,
           arg_max(stablecoin_transaction_count::DOUBLE, block_date) AS tracked_count,
           arg_max(coalesce(stablecoin_quantity_transferred, 0)::VARCHAR::DOUBLE, block_date) AS tracked_volume
    FROM stablecoin_network_share
)
SELECT coalesce(share_day, network_day) AS latest_day,
       coalesce(counts[1], 0) AS transaction_count,
       coalesce(list_avg(counts[2:8]), 0) AS avg_prior_7d_transaction_count,
       transaction_count - avg_prior_7d_transaction_count AS transaction_delta_vs_prior_7d,
       coalesce(fees[1], 0) AS gas_paid_eth,
       coalesce(list_avg(fees[2:8]), 0) AS avg_prior_7d_gas_paid_eth,
       gas_paid_eth - avg_prior_7d_gas_paid_eth AS gas_delta_vs_prior_7d,
       coalesce(shares[1], 0) AS share_of_network_transactions,
       coalesce(list_avg(shares[2:8]), 0) AS avg_prior_7d_share_of_network_transactions,
       share_of_network_transactions - avg_prior_7d_share_of_network_transactions AS share_delta_vs_prior_7d,
       coalesce(tracked_count, 0) AS stablecoin_transaction_count,
       coalesce(tracked_volume, 0) AS stablecoin_quantity_transferred,
       (SELECT coalesce(list({'asset_symbol': asset_symbol, 'issuer': nullif(issuer, ''),
                              'quantity_transferred': coalesce(quantity_transferred, 0),
                              'net_issuance': coalesce(net_issuance, 0),
                              'active_wallet_count': coalesce(active_wallet_count, 0)}
                             ORDER BY asset_symbol, asset_name NULLS FIRST, issuer NULLS FIRST), [])
        FROM stablecoin_daily_flows
        WHERE block_date = coalesce(share_day, network_day)) AS asset_highlights,
       (SELECT coalesce(list({'asset_symbol': asset_symbol, 'wallet_address': wallet_address,
                              'issuer': nullif(issuer, ''), 'net_flow': coalesce(net_flow, 0),
                              'transaction_count': w.transaction_count} ORDER BY row_no), [])
        FROM exported_wallets w
        WHERE row_no <= 5) AS top_wallets
FROM network POSITIONAL JOIN share
