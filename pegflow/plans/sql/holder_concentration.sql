-- uses: holder_balances
SELECT asset_symbol, n AS holder_count, total AS total_balance,
       sum(balance) FILTER (i > n - 10)::DOUBLE / total::DOUBLE AS top10_share,
       min(n - i + 1) FILTER (with_larger > total - with_larger) AS majority_holders,
       sum(pow(balance::DOUBLE / total::DOUBLE, 2)) AS hhi,
       sum((2 * i - n - 1) * balance::DOUBLE) / (n * total::DOUBLE) AS gini
FROM (
    SELECT asset_symbol, balance, count(*) OVER symbol AS n, sum(balance) OVER symbol AS total,
           row_number() OVER (symbol ORDER BY balance, account) AS i,
           sum(balance) OVER (symbol ORDER BY balance DESC, account DESC) AS with_larger
    FROM holder_balances
    WHERE balance > 0 AND account <> '0x0000000000000000000000000000000000000000'
    WINDOW symbol AS (PARTITION BY asset_symbol)
)
GROUP BY asset_symbol, n, total
