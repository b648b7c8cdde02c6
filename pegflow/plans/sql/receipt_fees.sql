-- Every receipt with its exact fee.
-- uses: stage_receipts
SELECT *, gas_used * effective_gas_price_wei * 0.000000000000000001 AS fee_eth FROM stage_receipts
