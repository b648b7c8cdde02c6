-- uses: transfer_history
SELECT DISTINCT * EXCLUDE (block_date, digits, ingested_at) FROM transfer_history
