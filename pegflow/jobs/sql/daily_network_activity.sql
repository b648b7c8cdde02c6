-- uses: network_history
SELECT * FROM network_history WHERE block_date >= DATE '2025-03-01'
