-- uses: tracked_transfers
WITH events AS (
    SELECT *, CASE WHEN '0x' || repeat('0', 40) IN (from_address, to_address) THEN 'issuance'
                   WHEN from_address <> to_address THEN 'paid' ELSE 'void' END AS kind
    FROM (SELECT DISTINCT * FROM tracked_transfers)
), nets AS (
    SELECT block_date, asset_symbol, sum(change) AS amount
    FROM (SELECT *, unnest([from_address, to_address]) AS wallet, unnest([-amount, amount]) AS change
          FROM events WHERE kind = 'paid')
    GROUP BY block_date, asset_symbol, transaction_hash, wallet
), parts AS (
    SELECT block_date, asset_symbol, 'gross' AS kind, coalesce(amount, 0) AS amount FROM tracked_transfers
    UNION ALL SELECT block_date, asset_symbol, kind, coalesce(amount, 0) FROM events
    UNION ALL SELECT block_date, asset_symbol, 'settled', amount FROM nets WHERE amount > 0
)
SELECT block_date, asset_symbol, sum(if(kind = 'gross', amount, 0)) AS gross_volume,
       gross_volume - sum(if(kind IN ('issuance', 'void', 'paid'), amount, 0)) AS repeat_volume,
       sum(if(kind = 'issuance', amount, 0)) AS issuance_volume, sum(if(kind = 'void', amount, 0)) AS void_volume,
       sum(if(kind = 'paid', amount, 0)) - sum(if(kind = 'settled', amount, 0)) AS routed_volume,
       sum(if(kind = 'settled', amount, 0)) AS settled_volume
FROM parts GROUP BY block_date, asset_symbol
