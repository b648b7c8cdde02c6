-- The network mart without a lookback.
-- uses: transaction_history, block_history, receipt_fees
SELECT block_date, block_count, transactions.* EXCLUDE (block_date), avg_base_fee_gwei
FROM (
    SELECT block_date, count(*) AS transaction_count,
           count(DISTINCT from_address) AS active_senders, count(DISTINCT to_address) AS active_receivers,
           count(*) FILTER (tx_status = 1) AS successful_transaction_count,
           sum(gas_used) AS total_gas_used, sum(fee_eth) AS total_gas_paid_eth
    FROM transaction_history LEFT JOIN receipt_fees USING (block_number, transaction_hash)
    GROUP BY ALL
) transactions
LEFT JOIN (
    SELECT block_date, count(*) AS block_count, avg(base_fee_per_gas_wei) / 1e9 AS avg_base_fee_gwei
    FROM block_history
    GROUP BY ALL
) USING (block_date)
