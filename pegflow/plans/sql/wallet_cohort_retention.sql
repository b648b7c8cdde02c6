-- uses: wallet_days
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY asset_symbol, cohort_week) AS cohort_size
    FROM (
        SELECT asset_symbol, wallet_address, date_trunc('week', min(block_date))::DATE AS cohort_week
        FROM wallet_days
        GROUP BY ALL
    )
)
SELECT asset_symbol, cohort_week, (block_date - cohort_week) // 7 AS week_offset, cohort_size,
       count(DISTINCT wallet_address) AS active_wallets, active_wallets / cohort_size AS retention
FROM wallet_days JOIN cohorts USING (asset_symbol, wallet_address)
GROUP BY asset_symbol, cohort_week, week_offset, cohort_size
