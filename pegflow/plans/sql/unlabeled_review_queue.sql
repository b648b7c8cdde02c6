-- uses: stablecoin_wallet_activity, current_labels
SELECT row_number() OVER (ORDER BY abs(net_flow) DESC, wallet_address) AS rank_no, *
FROM (
    SELECT wallet_address, sum(coalesce(gross_inflow, 0)) AS gross_inflow,
           sum(coalesce(gross_outflow, 0)) AS gross_outflow,
           sum(coalesce(gross_inflow, 0) - coalesce(gross_outflow, 0)) AS net_flow,
           count(DISTINCT asset_symbol) AS symbol_count, max(last_seen_at) AS last_seen_at, is_contract
    FROM stablecoin_wallet_activity
    WHERE wallet_address NOT IN (SELECT address FROM current_labels)
    GROUP BY ALL
)
QUALIFY rank_no <= 100
