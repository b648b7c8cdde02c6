-- uses: transaction_history
SELECT transaction_hash, block_number, block_timestamp, from_address, status AS tx_status,
       gas_used::DECIMAL(38, 0) * effective_gas_price * 0.000000000000000001 AS fee_eth
FROM transaction_history t JOIN chain_receipts r USING (block_number, transaction_hash)
WHERE abs(epoch_us(t.ingested_at) - epoch_us(r.ingested_at)) <= 168 * 3600000000
