-- uses: tracked_transfers, account_legs, daily_network_activity
SELECT block_date, transfers AS stablecoin_transfer_count, hashes AS stablecoin_transaction_count,
       wallets AS stablecoin_active_wallet_count, moved AS stablecoin_quantity_transferred,
       transaction_count AS network_transaction_count, hashes / transaction_count AS share_of_network_transactions
FROM (
    SELECT block_date, count(*) AS transfers, count(DISTINCT transaction_hash) AS hashes, sum(amount) AS moved
    FROM tracked_transfers
    GROUP BY ALL
)
LEFT JOIN (
    SELECT block_date, count(DISTINCT wallet_address) AS wallets FROM account_legs WHERE is_wallet GROUP BY ALL
) USING (block_date)
LEFT JOIN daily_network_activity USING (block_date)
