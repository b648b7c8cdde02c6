-- uses: stablecoin_network_share
SELECT block_date, network AS network_transaction_count, tracked AS stablecoin_transaction_count,
       network_change / days AS network_delta, tracked_change / days AS stablecoin_delta,
       (network_change - tracked_change) / days AS other_delta,
       if(abs(tracked_change) > abs(network_change - tracked_change), 'stablecoins', 'other') AS main_driver
FROM (
    SELECT *, count(*) OVER week AS days, network * days - sum(network) OVER week AS network_change,
           tracked * days - sum(tracked) OVER week AS tracked_change
    FROM (
        SELECT block_date, transaction_count AS network, coalesce(stablecoin_transaction_count, 0) AS tracked
        FROM daily_network_activity LEFT JOIN stablecoin_network_share USING (block_date)
    )
    WINDOW week AS (ORDER BY block_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
WHERE days > 0
