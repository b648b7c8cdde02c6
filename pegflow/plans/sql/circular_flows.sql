-- uses: payments
WITH links AS (
    SELECT block_date, asset_symbol, from_address, to_address, sum(amount) AS amount, count(*) AS n
    FROM payments
    GROUP BY ALL
)
SELECT block_date, asset_symbol, wallet_a, wallet_b, wallet_c,
       least(ab.amount, bc.amount, ca.amount) AS circulated_amount, ab.n + bc.n + ca.n AS payment_count
FROM links AS ab(block_date, asset_symbol, wallet_a, wallet_b)
JOIN links AS bc(block_date, asset_symbol, wallet_b, wallet_c) USING (block_date, asset_symbol, wallet_b)
JOIN links AS ca(block_date, asset_symbol, wallet_c, wallet_a) USING (block_date, asset_symbol, wallet_c, wallet_a)
WHERE wallet_a < wallet_b AND wallet_a < wallet_c
