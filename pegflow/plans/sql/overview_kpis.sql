-- uses: stablecoin_network_share
WITH series(metric, places, figures) AS (
    SELECT 'transaction_count', 0, list(transaction_count::DOUBLE ORDER BY block_date DESC)
    FROM daily_network_activity
    UNION ALL
    SELECT 'share_of_network_transactions', 4,
           list(coalesce(share_of_network_transactions, 0) ORDER BY block_date DESC)
    FROM stablecoin_network_share
    UNION ALL
    SELECT 'stablecoin_quantity_transferred', 2,
           list(coalesce(stablecoin_quantity_transferred, 0)::VARCHAR::DOUBLE ORDER BY block_date DESC)
    FROM stablecoin_network_share
    UNION ALL
    SELECT 'stablecoin_active_wallet_count', 0,
           list(coalesce(stablecoin_active_wallet_count, 0)::DOUBLE ORDER BY block_date DESC)
    FROM stablecoin_network_share
)
SELECT metric, coalesce(figures[1], 0) AS latest_value, coalesce(list_avg(figures[2:8]), 0) AS prior_mean,
       latest_value - prior_mean AS delta,
       if(places = 0, format('{:,}', round_even(latest_value, 0)::BIGINT),
          format('{:,.' || places || 'f}', latest_value)) AS value_text,
       if(delta < 0, '-', '+') || if(places = 0, format('{:,}', round_even(abs(delta), 0)::BIGINT),
                                     format('{:,.' || places || 'f}', abs(delta))) AS delta_text
FROM series
