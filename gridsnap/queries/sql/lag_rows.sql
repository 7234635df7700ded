-- The well-formed rows of lag loads, typed.
-- uses: checked_rows
SELECT capture_id, row_no, report, turn, captured_at, portal_id,
       cells[1] AS store_code, cells[2] AS warehouse_code, cells[3] AS feed,
       try_cast(cells[4] AS TIMESTAMP) AS trx_ts, try_cast(cells[5] AS TIMESTAMP) AS server_ts,
       try_cast(cells[6] AS BIGINT) AS lag_minutes, cells[7] AS status, cut_off,
       coalesce(upper(cells[3]) = upper(page_feed), false) AS on_own_feed
FROM checked_rows
WHERE is_lag AND defect IS NULL
