-- uses: transaction_history, transfer_history
SELECT source_table, block_date, count(*) AS row_count, count(*) FILTER (lag > 3600) AS late_rows,
       count(*) FILTER (make_timestamp(epoch_us(ingested_at))::DATE > block_date) AS next_day_rows,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_seconds,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_seconds,
       max(ingested_at) AS complete_at
FROM (
    SELECT *, floor((epoch_us(ingested_at) - epoch_us(block_timestamp)) / 1000000)::BIGINT AS lag
    FROM (
        SELECT 'chain_transactions' AS source_table, block_date, block_timestamp, ingested_at
        FROM transaction_history
        UNION ALL
        SELECT 'token_transfers', block_date, block_timestamp, ingested_at FROM transfer_history
    )
)
GROUP BY source_table, block_date
