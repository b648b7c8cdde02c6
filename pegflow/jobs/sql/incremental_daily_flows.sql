-- The flows mart computed afresh from everything that has arrived by the end of each load.
-- uses: tracked_history, account_legs, load_schedule
SELECT load_no, block_date, asset_name, asset_symbol, issuer, transfer_count, transaction_count,
       active_wallet_count, moved AS quantity_transferred, minted AS minted_quantity, burned AS burned_quantity,
       minted - burned AS net_issuance, mint_event_count, burn_event_count
FROM (
    SELECT load_no, block_date, asset_name, asset_symbol, issuer,
           count(*) AS transfer_count, count(DISTINCT transaction_hash) AS transaction_count,
           sum(amount) AS moved, sum(if(is_mint, amount, 0)) AS minted, sum(if(is_burn, amount, 0)) AS burned,
           count(*) FILTER (is_mint) AS mint_event_count, count(*) FILTER (is_burn) AS burn_event_count
    FROM tracked_history JOIN load_schedule ON epoch_us(ingested_at) < before_us AND block_date >= start_date
    GROUP BY ALL
)
LEFT JOIN (
    SELECT load_no, block_date, asset_symbol, count(DISTINCT wallet_address) AS active_wallet_count
    FROM account_legs JOIN load_schedule ON epoch_us(ingested_at) < before_us AND block_date >= start_date
    WHERE is_wallet
    GROUP BY ALL
) USING (load_no, block_date, asset_symbol)
