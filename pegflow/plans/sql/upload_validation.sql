-- uses: upload_files
SELECT upload_id,
       coalesce(list(file_name ORDER BY file_name) FILTER (row_count IS NULL), []) AS missing_files,
       coalesce(list(file_name ORDER BY file_name) FILTER (row_count = 0), []) AS empty_files,
       coalesce(sum(row_count), 0)::BIGINT AS data_rows,
       count(*) FILTER (row_count > 0) = 4 AS is_usable
FROM (
    SELECT DISTINCT upload_id, unnest(['daily_network_activity.csv', 'stablecoin_daily_flows.csv',
                                       'stablecoin_network_share.csv', 'stablecoin_wallet_activity.csv']) AS file_name
    FROM report_uploads
)
LEFT JOIN (
    SELECT upload_id, file_name, arg_max(greatest(len(lines) - 1, 0), file_id) AS row_count
    FROM upload_files
    GROUP BY ALL
) USING (upload_id, file_name)
GROUP BY upload_id
