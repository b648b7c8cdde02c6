-- uses: tracked_history, current_labels
SELECT DISTINCT transaction_hash, event_index, block_timestamp, asset_symbol, from_address, to_address, amount,
       CASE WHEN is_mint THEN 'mint' WHEN is_burn THEN 'burn' ELSE 'transfer' END AS alert_kind,
       sender.category AS from_category, receiver.category AS to_category
FROM tracked_history
LEFT JOIN current_labels sender ON sender.address = from_address
LEFT JOIN current_labels receiver ON receiver.address = to_address
WHERE block_date >= DATE '2025-03-01' AND amount >= 100000
