-- uses: transfer_history
SELECT block_date, outcome, count(*) AS row_count
FROM (
    SELECT block_date,
           CASE WHEN (regexp_full_match(token_address, '0x[0-9a-f]{40}')
                      AND regexp_full_match(from_address, '0x[0-9a-f]{40}')
                      AND regexp_full_match(to_address, '0x[0-9a-f]{40}')) IS NOT TRUE THEN 'bad_address'
                WHEN digits IS NULL THEN 'bad_quantity'
                WHEN row_number() OVER (PARTITION BY transaction_hash, event_index, block_number, block_timestamp,
                                        token_address, from_address, to_address, quantity) = 1 THEN 'accepted'
                ELSE 'repeat' END AS outcome
    FROM transfer_history
)
GROUP BY ALL
