-- uses: tracked_history, receipt_fees
SELECT block_date, asset_symbol, count(*) AS transaction_count, count(*) - count(fee) AS unpriced_count,
       coalesce(sum(fee), 0) AS gross_fee_eth, coalesce(sum(fee::DOUBLE / symbols), 0) AS allocated_fee_eth
FROM (
    SELECT *, count(*) OVER (PARTITION BY block_date, block_number, transaction_hash) AS symbols
    FROM (SELECT DISTINCT block_date, block_number, transaction_hash, asset_symbol FROM tracked_history)
    WHERE block_date >= DATE '2025-03-01'
)
LEFT JOIN (
    SELECT block_number, transaction_hash, max(fee_eth) AS fee FROM receipt_fees GROUP BY ALL
) USING (block_number, transaction_hash)
GROUP BY ALL
