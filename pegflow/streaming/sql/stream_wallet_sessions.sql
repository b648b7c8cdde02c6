-- uses: account_legs
SELECT wallet_address, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end,
       count(*) AS leg_count, coalesce(sum(inflow), 0) AS inflow, coalesce(sum(outflow), 0) AS outflow
FROM (
    SELECT *, sum(if(pause <= 7200000000, 0, 1)) OVER (PARTITION BY wallet_address ORDER BY block_timestamp)
              AS session_no
    FROM (
        SELECT *, epoch_us(block_timestamp)
                  - lag(epoch_us(block_timestamp)) OVER (PARTITION BY wallet_address ORDER BY block_timestamp) AS pause
        FROM account_legs
        WHERE is_wallet AND block_date >= DATE '2025-03-01'
    )
)
GROUP BY wallet_address, session_no
