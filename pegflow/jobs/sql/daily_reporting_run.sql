-- uses: warehouse_build, ops_summary
SELECT relation_name AS artifact, 'build' AS stage_name, 1::BIGINT AS attempt_no, row_count AS item_count
FROM warehouse_build
WHERE relation_kind = 'table'
UNION ALL
SELECT relation_name || '.csv', 'export', 2,
       if(relation_name = 'stablecoin_wallet_activity', least(row_count, 100), row_count)
FROM warehouse_build
WHERE relation_kind = 'table'
UNION ALL
SELECT unnest(['llm_context.json', 'weekly_brief.md']), 'brief', 2, len(asset_highlights) + len(top_wallets)
FROM ops_summary
