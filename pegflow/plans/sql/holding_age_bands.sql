-- uses: tracked_history
WITH moving AS (
    SELECT * FROM tracked_history WHERE coalesce(from_address <> to_address, true)
), days AS (
    SELECT asset_symbol, wallet, block_date AS active_date,
           coalesce(sum(amount) FILTER (receives), 0) AS inflow, coalesce(sum(amount) FILTER (NOT receives), 0) AS outflow
    FROM (SELECT *, unnest([from_address, to_address]) AS wallet, unnest([false, true]) AS receives FROM moving)
    WHERE wallet <> '0x' || repeat('0', 40) GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(block_date), max(block_date), INTERVAL 1 DAY))::DATE AS block_date FROM moving
), lots AS (
    -- What is left of a day's inflow once all outflows so far have been taken from the oldest ones.
    SELECT asset_symbol, wallet, block_date, block_date - active_date AS age,
           least(inflow, sum(inflow) OVER (holding ORDER BY active_date) - sum(outflow) OVER holding) AS held
    FROM days JOIN calendar ON active_date <= block_date
    WINDOW holding AS (PARTITION BY asset_symbol, wallet, block_date)
)
SELECT asset_symbol, block_date,
       CASE WHEN age = 0 THEN '0' WHEN age < 7 THEN '1-6' WHEN age < 30 THEN '7-29' ELSE '30+' END AS age_band,
       sum(held) AS held_amount, count(DISTINCT wallet) AS holder_count
FROM lots WHERE held > 0 GROUP BY ALL
