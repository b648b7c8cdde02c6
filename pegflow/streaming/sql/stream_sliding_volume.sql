-- uses: tracked_history
SELECT to_timestamp(period * 21600) AS period_start, asset_symbol, to_timestamp((period + 4) * 21600) AS period_end,
       count(*) AS transfer_count, coalesce(sum(amount), 0) AS volume,
       coalesce(sum(amount) FILTER (is_mint), 0) - coalesce(sum(amount) FILTER (is_burn), 0) AS net_issuance
FROM (SELECT *, epoch_us(block_timestamp) // 21600000000 - unnest(range(4)) AS period FROM tracked_history)
WHERE block_date >= DATE '2025-03-01'
GROUP BY period, asset_symbol
