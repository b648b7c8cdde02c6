-- The standing loads: what each takes in, and where its lookback starts.
SELECT CAST(load_no AS BIGINT) AS load_no, epoch_us(before) AS before_us, start_date
FROM (VALUES (1, TIMESTAMP '2025-03-20', DATE '2025-02-17'),
             (2, TIMESTAMP '2025-03-29', DATE '2025-02-26'),
             (3, TIMESTAMP '9999-12-31', DATE '2025-03-01')) AS loads(load_no, before, start_date)
