-- uses: stablecoin_daily_flows
WITH grid AS (
    SELECT block_date, asset_name, asset_symbol, issuer, coalesce(sum(quantity_transferred), 0) AS volume
    FROM (
        SELECT * FROM stablecoin_daily_flows
        UNION ALL BY NAME
        SELECT *, unnest((SELECT list(DISTINCT block_date) FROM stablecoin_daily_flows)) AS block_date
        FROM (SELECT DISTINCT asset_name, asset_symbol, issuer FROM stablecoin_daily_flows)
    )
    GROUP BY ALL
), changes AS (
    SELECT *, count(*) OVER week AS days, avg(volume) OVER week AS prior_mean,
           volume * days - sum(volume) OVER week AS change
    FROM grid
    WINDOW week AS (PARTITION BY asset_name, asset_symbol, issuer ORDER BY block_date
                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT block_date, asset_name, asset_symbol, issuer, volume, prior_mean, change::DOUBLE / days AS delta,
       (sum(change) OVER (PARTITION BY block_date, issuer))::DOUBLE / days AS issuer_delta,
       abs(change)::DOUBLE / nullif(sum(abs(change)) OVER same_day, 0)::DOUBLE AS share_of_change,
       change <> 0 AND abs(change) = max(abs(change)) OVER same_day AS is_driver
FROM changes
WHERE days > 0
WINDOW same_day AS (PARTITION BY block_date)
