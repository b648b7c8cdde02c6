-- uses: holder_balances
SELECT row_number() OVER (ORDER BY balance DESC NULLS LAST, account NULLS FIRST) AS rank_no, account, balance
FROM holder_balances
WHERE asset_symbol = 'ORVD'
QUALIFY rank_no <= 20
