-- uses: filled_flows
SELECT row_number() OVER (PARTITION BY asset_symbol
                          ORDER BY block_date DESC, asset_name NULLS FIRST, issuer NULLS FIRST) AS rank_no, *
FROM filled_flows
QUALIFY rank_no <= 20
