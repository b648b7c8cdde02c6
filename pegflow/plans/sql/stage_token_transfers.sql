-- uses: transfer_history
SELECT transaction_hash, block_timestamp, block_date, token_address, from_address, to_address,
       CAST(digits AS DECIMAL(38, 0)) AS quantity_raw
FROM transfer_history
WHERE block_date >= DATE '2025-03-01'
