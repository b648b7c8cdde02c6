-- uses: payments
SELECT s.asset_symbol, from_address AS wallet_address, sent_at, received_at, sent_amount, received_amount
FROM (
    SELECT asset_symbol, from_address, block_timestamp AS sent_at, sum(amount) AS sent_amount
    FROM payments
    GROUP BY ALL
) s
ASOF JOIN (
    SELECT asset_symbol, to_address, block_timestamp AS received_at, sum(amount) AS received_amount
    FROM payments
    GROUP BY ALL
) a ON s.asset_symbol = a.asset_symbol AND from_address = to_address AND sent_at > received_at
WHERE epoch_us(sent_at) - epoch_us(received_at) <= 86400000000
  AND sent_amount * 100 BETWEEN received_amount * 95 AND received_amount * 100
