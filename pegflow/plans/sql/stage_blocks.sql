-- uses: block_history
SELECT * FROM block_history WHERE block_date >= DATE '2025-03-01'
