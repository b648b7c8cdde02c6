-- uses: account_legs
SELECT asset_symbol, wallet_address AS account, sum(inflow) AS total_received, sum(outflow) AS total_sent,
       sum(inflow) - sum(outflow) AS balance
FROM account_legs
GROUP BY ALL
