-- Recent transfers of value between two different wallets.
-- uses: tracked_history
SELECT * FROM tracked_history
WHERE block_date >= DATE '2025-03-01' AND amount > 0 AND from_address <> to_address AND NOT (is_mint OR is_burn)
