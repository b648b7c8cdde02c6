-- uses: stablecoin_network_share
SELECT block_date, stablecoin_transaction_count,
       coalesce(share_of_network_transactions, 0) AS share_of_network_transactions, transaction_count,
       CASE WHEN transaction_count IS NOT NULL THEN coalesce(total_gas_paid_eth, 0) END AS total_gas_paid_eth
FROM stablecoin_network_share LEFT JOIN daily_network_activity USING (block_date)
