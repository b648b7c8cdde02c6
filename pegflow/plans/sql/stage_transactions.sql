-- uses: transaction_history
SELECT * EXCLUDE (ingested_at) FROM transaction_history WHERE block_date >= DATE '2025-03-01'
