SELECT block_number, transaction_hash, CAST(gas_used AS DECIMAL(38, 0)) AS gas_used,
       CAST(effective_gas_price AS DECIMAL(38, 0)) AS effective_gas_price_wei, status AS tx_status
FROM chain_receipts
