-- uses: quality_report, stage_token_transfers
SELECT *, (SELECT count(*) FROM quality_report q WHERE q.relation_name = r.relation_name AND NOT passed)
          AS failed_checks
FROM (
    SELECT 'daily_network_activity', 'table', count(*) FROM daily_network_activity
    UNION ALL SELECT 'stablecoin_daily_flows', 'table', count(*) FROM stablecoin_daily_flows
    UNION ALL SELECT 'stablecoin_network_share', 'table', count(*) FROM stablecoin_network_share
    UNION ALL SELECT 'stablecoin_wallet_activity', 'table', count(*) FROM stablecoin_wallet_activity
    UNION ALL SELECT 'staged_blocks', 'view', count(*) FROM stage_blocks
    UNION ALL SELECT 'staged_transactions', 'view', count(*) FROM stage_transactions
    UNION ALL SELECT 'staged_token_transfers', 'view', count(*) FROM stage_token_transfers
    UNION ALL SELECT 'staged_receipts', 'view', count(*) FROM chain_receipts
    UNION ALL SELECT 'staged_accounts', 'view', count(*) FROM chain_accounts
    UNION ALL SELECT 'staged_assets', 'view', count(*) FROM monitored_assets
) AS r(relation_name, relation_kind, row_count)
