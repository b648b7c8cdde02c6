-- The wallet mart twice over: all its rows, and the exported ones.
-- uses: exported_wallets
SELECT *, if(is_contract, 'Contracts', 'EOAs') AS wallet_type
FROM (
    SELECT 'all' AS wallet_scope, * FROM stablecoin_wallet_activity
    UNION ALL
    SELECT 'exported', * EXCLUDE (row_no) FROM exported_wallets
)
