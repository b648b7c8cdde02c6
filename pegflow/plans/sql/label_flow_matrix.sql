-- uses: tracked_history, current_labels
SELECT block_date, asset_symbol,
       CASE WHEN from_address IS NULL THEN 'missing' WHEN is_mint THEN 'zero'
            ELSE coalesce(sender.category, 'unlabeled') END AS from_category,
       CASE WHEN to_address IS NULL THEN 'missing' WHEN is_burn THEN 'zero'
            ELSE coalesce(receiver.category, 'unlabeled') END AS to_category,
       count(*) AS transfer_count, coalesce(sum(amount), 0) AS volume
FROM tracked_history
LEFT JOIN current_labels sender ON sender.address = from_address
LEFT JOIN current_labels receiver ON receiver.address = to_address
WHERE block_date >= DATE '2025-03-01'
GROUP BY ALL
