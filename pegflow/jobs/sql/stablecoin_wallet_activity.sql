-- uses: incremental_wallet_activity
SELECT * EXCLUDE (last_load_no) FROM incremental_wallet_activity
