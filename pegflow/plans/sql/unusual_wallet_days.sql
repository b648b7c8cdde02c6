-- uses: wallet_days
SELECT asset_symbol, wallet_address, block_date, net_flow, prior_days, prior_net_flow,
       deviation / nullif(spread, 0) AS z_score
FROM (
    SELECT *, count(*) OVER baseline AS prior_days, sum(net_flow) OVER baseline AS prior_net_flow,
           (net_flow * prior_days - prior_net_flow)::DOUBLE / prior_days AS deviation,
           if(min(net_flow) OVER baseline = max(net_flow) OVER baseline, 0, stddev_pop(net_flow) OVER baseline)
               AS spread
    FROM (SELECT *, inflow - outflow AS net_flow FROM wallet_days)
    WINDOW baseline AS (PARTITION BY asset_symbol, wallet_address ORDER BY block_date
                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
WHERE block_date >= DATE '2025-03-01' AND prior_days >= 3
  AND abs(net_flow * prior_days - prior_net_flow) > 10000 * prior_days AND abs(deviation) > 3 * spread
