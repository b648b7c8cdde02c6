SELECT lower(address) AS address, is_contract FROM chain_accounts
