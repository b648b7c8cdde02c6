-- uses: tracked_history
SELECT asset_symbol, block_date, net_issuance,
       sum(net_issuance) OVER (PARTITION BY asset_symbol ORDER BY block_date) AS supply, volume,
       CASE WHEN supply > 0 THEN volume::DOUBLE / supply::DOUBLE END AS turnover
FROM (
    SELECT asset_symbol, block_date, coalesce(sum(amount), 0) AS volume,
           coalesce(sum(amount) FILTER (is_mint), 0) - coalesce(sum(amount) FILTER (is_burn), 0) AS net_issuance
    FROM (
        SELECT asset_symbol,
               unnest(generate_series(min(block_date)::TIMESTAMP, (SELECT max(block_date) FROM tracked_history),
                                      INTERVAL 1 DAY))::DATE AS block_date
        FROM tracked_history
        GROUP BY asset_symbol
    )
    LEFT JOIN tracked_history USING (asset_symbol, block_date)
    GROUP BY ALL
)
