-- uses: lag_rows
SELECT * FROM sync_history
UNION ALL
SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off
FROM lag_rows
WHERE report = 'inventory' AND on_own_feed
