-- uses: wallet_scopes
SELECT wallet_scope, segment, ranking_mode,
       row_number() OVER (PARTITION BY wallet_scope, segment, ranking_mode ORDER BY coalesce(measure, 0) DESC,
                          asset_name NULLS FIRST, asset_symbol, issuer NULLS FIRST, wallet_address) AS rank_no,
       asset_symbol, issuer, wallet_address, transaction_count, coalesce(gross_inflow, 0) AS gross_inflow,
       coalesce(gross_outflow, 0) AS gross_outflow, coalesce(net_flow, 0) AS net_flow, active_days, is_contract
FROM (
    SELECT *, unnest(['abs_net_flow', 'gross_inflow', 'gross_outflow', 'transaction_count']) AS ranking_mode,
           unnest([abs(net_flow), gross_inflow, gross_outflow, transaction_count::DECIMAL(38, 18)]) AS measure
    FROM (SELECT *, unnest(['All', wallet_type]) AS segment FROM wallet_scopes)
)
QUALIFY rank_no <= 25
