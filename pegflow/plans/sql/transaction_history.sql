-- Transactions of every date, normalised.
SELECT block_number, transaction_hash, lower(from_address) AS from_address, lower(to_address) AS to_address,
       block_timestamp, CAST(make_timestamp(epoch_us(block_timestamp)) AS DATE) AS block_date,
       CAST(CASE WHEN regexp_full_match(value, '[0-9]{1,38}') THEN value END AS DECIMAL(38, 0)) AS value_wei,
       ingested_at
FROM chain_transactions
