-- uses: upload_daily_load, upload_validation
SELECT upload_id, metric, latest_day, figures[1] AS latest_value, coalesce(list_avg(figures[2:8]), 0) AS prior_mean,
       latest_value - prior_mean AS delta
FROM (
    SELECT upload_id, metric, max(block_date) AS latest_day,
           list(metric_value ORDER BY block_date DESC, row_no) AS figures
    FROM upload_daily_load
    WHERE block_date IS NOT NULL
      AND metric IN ('transaction_count', 'share_of_network_transactions', 'stablecoin_quantity_transferred',
                     'stablecoin_active_wallet_count')
      AND upload_id IN (SELECT upload_id FROM upload_validation WHERE is_usable)
      AND file_id IN (SELECT max(file_id) FROM report_uploads
                      WHERE file_name IN ('daily_network_activity.csv', 'stablecoin_network_share.csv')
                      GROUP BY upload_id, file_name)
    GROUP BY ALL
)
