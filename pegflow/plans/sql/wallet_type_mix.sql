-- uses: wallet_scopes
SELECT wallet_scope, wallet_type, count(DISTINCT wallet_address) AS wallet_count FROM wallet_scopes GROUP BY ALL
