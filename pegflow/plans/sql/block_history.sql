-- Blocks of every date.
SELECT block_number, block_timestamp, CAST(make_timestamp(epoch_us(block_timestamp)) AS DATE) AS block_date,
       CAST(base_fee_per_gas AS DECIMAL(38, 0)) AS base_fee_per_gas_wei
FROM chain_blocks
