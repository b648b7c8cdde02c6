-- uses: account_legs
WITH members AS (
    SELECT asset_symbol, coalesce(list(DISTINCT wallet_address) FILTER (is_wallet), []) AS wallets,
           list(DISTINCT transaction_hash) AS hashes
    FROM account_legs
    WHERE block_date >= DATE '2025-03-01'
    GROUP BY ALL
)
SELECT a.asset_symbol AS symbol_a, b.asset_symbol AS symbol_b, len(a.wallets) AS wallets_a,
       len(b.wallets) AS wallets_b, len(list_intersect(a.wallets, b.wallets)) AS shared_wallets,
       len(list_intersect(a.hashes, b.hashes)) AS shared_transactions,
       shared_wallets / nullif(wallets_a + wallets_b - shared_wallets, 0) AS jaccard
FROM members a JOIN members b ON a.asset_symbol < b.asset_symbol
