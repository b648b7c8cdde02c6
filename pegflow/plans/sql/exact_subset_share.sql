-- Every transfer has two legs, of which only the sender's has an outflow.
-- uses: account_legs, daily_network_activity
SELECT block_date, count(*) // 2 AS stablecoin_transfer_count,
       count(DISTINCT transaction_hash) AS stablecoin_transaction_count,
       nullif(count(DISTINCT wallet_address) FILTER (is_wallet), 0) AS stablecoin_active_wallet_count,
       sum(outflow) FILTER (amount IS NOT NULL) AS stablecoin_quantity_transferred,
       transaction_count AS network_transaction_count,
       stablecoin_transaction_count / transaction_count AS share_of_network_transactions
FROM account_legs LEFT JOIN daily_network_activity USING (block_date)
WHERE asset_symbol IN ('ORVD', 'QLRS') AND block_date BETWEEN DATE '2025-03-08' AND DATE '2025-03-28'
GROUP BY block_date, transaction_count
