-- The last load has seen every transfer.
-- uses: incremental_daily_flows
SELECT * EXCLUDE (load_no) FROM incremental_daily_flows WHERE load_no = 3
