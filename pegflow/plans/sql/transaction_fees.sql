-- uses: stage_transactions, receipt_fees
SELECT transaction_hash, block_number, block_date, from_address, tx_status, gas_used, effective_gas_price_wei,
       fee_eth
FROM stage_transactions LEFT JOIN receipt_fees USING (block_number, transaction_hash)
