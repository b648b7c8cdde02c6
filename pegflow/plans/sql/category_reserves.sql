-- uses: wallet_days, current_labels
WITH flows AS (
    SELECT asset_symbol, coalesce(category, 'unlabeled') AS category, block_date AS moved_on,
           sum(inflow - outflow) AS moved
    FROM wallet_days LEFT JOIN current_labels ON address = wallet_address
    GROUP BY ALL
)
SELECT asset_symbol, category, block_date, coalesce(sum(moved) FILTER (moved_on = block_date), 0) AS net_flow,
       sum(moved) FILTER (moved_on <= block_date) AS reserves
FROM (
    SELECT asset_symbol, category,
           unnest(generate_series(min(moved_on)::TIMESTAMP, (SELECT max(moved_on) FROM flows), INTERVAL 1 DAY))::DATE
               AS block_date
    FROM flows
    GROUP BY asset_symbol, category
)
JOIN flows USING (asset_symbol, category)
GROUP BY ALL
