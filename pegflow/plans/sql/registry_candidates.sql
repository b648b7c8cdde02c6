-- uses: stage_token_transfers, tracked_transfers
SELECT token_address, count(*) AS transfer_count,
       count(DISTINCT nullif(from_address, '0x0000000000000000000000000000000000000000')) AS sender_count,
       count(DISTINCT nullif(to_address, '0x0000000000000000000000000000000000000000')) AS receiver_count,
       count(DISTINCT block_date) AS active_days, count(DISTINCT transaction_hash) AS transaction_count,
       count(DISTINCT transaction_hash) FILTER (transaction_hash IN (SELECT transaction_hash FROM tracked_transfers))
           AS paired_transaction_count,
       count(*) - count(quantity_raw) AS unreadable_count
FROM stage_token_transfers
WHERE token_address IS NOT NULL AND token_address NOT IN (SELECT lower(contract_address) FROM monitored_assets)
GROUP BY token_address
