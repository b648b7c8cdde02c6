-- The figures that each line of the brief must state. The wording around them is free.
-- uses: ops_summary
SELECT section_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS figures
FROM (
    SELECT 'day', [[coalesce(latest_day::VARCHAR, '')]] FROM ops_summary
    UNION ALL
    SELECT 'network', [[printf('%.0f', transaction_count)], [printf('%.2f', transaction_delta_vs_prior_7d)],
                       [printf('%.4f', gas_paid_eth)], [printf('%.4f', gas_delta_vs_prior_7d)]]
    FROM ops_summary
    UNION ALL
    SELECT 'share', [[printf('%.4f', share_of_network_transactions)], [printf('%.4f', share_delta_vs_prior_7d)],
                     [printf('%.0f', stablecoin_transaction_count)],
                     [printf('%.2f', stablecoin_quantity_transferred)]]
    FROM ops_summary
    UNION ALL
    SELECT 'assets', [[a.asset_symbol, coalesce(a.issuer, ''), printf('%.2f', a.quantity_transferred::VARCHAR::DOUBLE),
                       printf('%.2f', a.net_issuance::VARCHAR::DOUBLE), a.active_wallet_count::VARCHAR]
                      FOR a IN asset_highlights]
    FROM ops_summary
    UNION ALL
    SELECT 'wallets', [[w.asset_symbol, w.wallet_address, printf('%.2f', w.net_flow::VARCHAR::DOUBLE),
                        w.transaction_count::VARCHAR]
                       FOR w IN top_wallets]
    FROM ops_summary
) AS sections(section_name, lines)
