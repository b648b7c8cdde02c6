-- The registry after each contract's latest valid edit.
WITH latest AS (
    SELECT * FROM registry_edits
    WHERE edit_kind = 'remove' OR (edit_kind = 'upsert' AND asset_symbol IS NOT NULL AND decimals BETWEEN 0 AND 18)
    QUALIFY row_number() OVER (PARTITION BY lower(contract_address) ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * FROM monitored_assets WHERE lower(contract_address) NOT IN (SELECT lower(contract_address) FROM latest)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_id, edited_at, edit_kind) FROM latest WHERE edit_kind = 'upsert'
