-- uses: lag_rows
SELECT capture_id, row_no, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, status
FROM lag_rows
