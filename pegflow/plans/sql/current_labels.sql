-- The latest usable label of each address.
SELECT lower(address) AS address, lower(trim(category, ' ')) AS category, labeled_at
FROM wallet_labels
WHERE trim(category, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY lower(address) ORDER BY labeled_at DESC, lower(trim(category, ' '))) = 1
