-- uses: block_history, transaction_history, transfer_history
SELECT block_date, count(*) FILTER (kind = 'block') AS block_rows,
       count(*) FILTER (kind = 'transaction') AS transaction_rows,
       count(*) FILTER (kind = 'transfer') AS transfer_rows,
       count(*) FILTER (blocks = 0) AS without_block, count(*) FILTER (anywhere = 0) AS without_receipt,
       count(*) FILTER (anywhere > 0 AND in_block = 0) AS receipt_elsewhere,
       count(*) FILTER (in_block > 1) AS several_receipts, count(*) FILTER (parents = 0) AS orphan_transfers
FROM (
    SELECT block_date, 'block' AS kind FROM block_history
    UNION ALL BY NAME
    SELECT block_date, 'transaction' AS kind,
           (SELECT count(*) FROM chain_blocks b WHERE b.block_number = t.block_number) AS blocks,
           (SELECT count(*) FROM chain_receipts r WHERE r.transaction_hash = t.transaction_hash) AS anywhere,
           (SELECT count(*) FROM chain_receipts r
            WHERE r.transaction_hash = t.transaction_hash AND r.block_number = t.block_number) AS in_block
    FROM transaction_history t
    UNION ALL BY NAME
    SELECT block_date, 'transfer' AS kind,
           (SELECT count(*) FROM chain_transactions t WHERE t.transaction_hash = m.transaction_hash) AS parents
    FROM transfer_history m
)
GROUP BY ALL
