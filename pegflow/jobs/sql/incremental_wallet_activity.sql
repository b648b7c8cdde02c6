-- The wallet mart, with the last load that brought each row a transfer.
-- uses: account_legs, load_schedule
SELECT * EXCLUDE (arrived_us),
       wallet_address IN (SELECT lower(address) FROM chain_accounts a WHERE a.is_contract) AS is_contract,
       (SELECT min(load_no) FROM load_schedule WHERE arrived_us < before_us) AS last_load_no
FROM (
    SELECT asset_name, asset_symbol, issuer, wallet_address,
           min(block_timestamp) AS first_seen_at, max(block_timestamp) AS last_seen_at,
           count(DISTINCT transaction_hash) AS transaction_count,
           sum(inflow) AS gross_inflow, sum(outflow) AS gross_outflow, sum(inflow) - sum(outflow) AS net_flow,
           count(DISTINCT block_date) AS active_days, max(epoch_us(ingested_at)) AS arrived_us
    FROM account_legs
    WHERE is_wallet AND block_date >= DATE '2025-03-01'
    GROUP BY ALL
)
