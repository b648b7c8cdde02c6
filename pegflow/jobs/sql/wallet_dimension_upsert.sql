-- uses: current_labels
SELECT address, coalesce(said_true, false) AS is_contract, coalesce(said_true AND said_false, false) AS flag_conflict,
       first_ingested_at, last_ingested_at, category, labeled_at
FROM (SELECT lower(address) AS address FROM chain_accounts UNION SELECT lower(address) FROM wallet_labels)
LEFT JOIN (
    SELECT lower(address) AS address, bool_or(is_contract) AS said_true, bool_or(NOT is_contract) AS said_false,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM chain_accounts
    GROUP BY 1
) USING (address)
LEFT JOIN current_labels USING (address)
