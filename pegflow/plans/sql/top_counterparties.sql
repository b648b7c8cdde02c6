-- uses: payments
SELECT wallet_address,
       row_number() OVER (PARTITION BY wallet_address ORDER BY sent + received DESC, counterparty) AS rank_no,
       counterparty, sent, received, payment_count,
       (sent + received)::DOUBLE / (sum(sent + received) OVER (PARTITION BY wallet_address))::DOUBLE AS volume_share
FROM (
    SELECT wallet_address, counterparty, sum(paid) AS sent, sum(got) AS received, count(*) AS payment_count
    FROM (
        SELECT from_address, to_address, amount, 0 FROM payments
        UNION ALL
        SELECT to_address, from_address, 0, amount FROM payments
    ) AS legs(wallet_address, counterparty, paid, got)
    GROUP BY ALL
)
QUALIFY rank_no <= 3
