-- Transfers of monitored assets over all history. The amount is the quantity with a decimal point put in.
-- uses: transfer_history, asset_registry
SELECT transaction_hash, event_index, block_timestamp, block_date,
       asset_name, upper(asset_symbol) AS asset_symbol, issuer, from_address, to_address,
       CASE WHEN decimals BETWEEN 0 AND 18 THEN TRY_CAST(
           left(lpad(digits, 39, '0'), 39 - decimals) || '.' || right(lpad(digits, 39, '0'), decimals)
           AS DECIMAL(38, 18)) END AS amount,
       block_number, ingested_at,
       from_address = '0x0000000000000000000000000000000000000000' AS is_mint,
       to_address = '0x0000000000000000000000000000000000000000' AS is_burn
FROM transfer_history JOIN asset_registry ON token_address = lower(contract_address)
