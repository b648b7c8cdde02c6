-- uses: network_history
SELECT *, CAST(if(block_date < DATE '2025-03-01', 1, 2) AS BIGINT) AS run_no FROM network_history
