-- uses: stage_transactions, tracked_transfers
SELECT to_timestamp(epoch_us(block_timestamp) // 3600000000 * 3600) AS hour_start,
       count(DISTINCT network_hash) AS network_transaction_count,
       count(DISTINCT tracked_hash) AS stablecoin_transaction_count,
       stablecoin_transaction_count / nullif(network_transaction_count, 0) AS share_of_network_transactions
FROM (
    SELECT block_timestamp, transaction_hash AS network_hash FROM stage_transactions
    UNION ALL BY NAME
    SELECT block_timestamp, transaction_hash AS tracked_hash FROM tracked_transfers
)
GROUP BY hour_start
