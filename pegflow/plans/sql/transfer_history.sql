-- Transfers of every token and date, normalised.
SELECT transaction_hash, event_index, block_number, block_timestamp,
       CAST(make_timestamp(epoch_us(block_timestamp)) AS DATE) AS block_date,
       lower(address) AS token_address, lower(from_address) AS from_address, lower(to_address) AS to_address,
       quantity, CASE WHEN regexp_full_match(quantity, '[0-9]{1,38}') THEN quantity END AS digits, ingested_at
FROM token_transfers
