-- uses: tracked_history
SELECT * EXCLUDE (block_number, ingested_at, is_mint, is_burn)
FROM tracked_history
WHERE block_date >= DATE '2025-03-01'
