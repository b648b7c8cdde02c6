-- uses: daily_network_activity, stablecoin_daily_flows
SELECT n.block_date,
       coalesce(sum(f.transfer_count), 0)::BIGINT AS stablecoin_transfer_count,
       coalesce(sum(f.transaction_count), 0)::BIGINT AS stablecoin_transaction_count,
       coalesce(sum(f.active_wallet_count), 0)::BIGINT AS stablecoin_active_wallet_count,
       coalesce(sum(f.quantity_transferred), 0) AS stablecoin_quantity_transferred,
       n.transaction_count AS network_transaction_count,
       stablecoin_transaction_count / n.transaction_count AS share_of_network_transactions,
       true AS share_is_estimated
FROM daily_network_activity n
LEFT JOIN stablecoin_daily_flows f ON f.block_date = n.block_date AND asset_symbol IN ('ORVD', 'QLRS')
WHERE n.block_date BETWEEN DATE '2025-03-08' AND DATE '2025-03-28'
GROUP BY n.block_date, n.transaction_count
