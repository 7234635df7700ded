-- The stored history and what lag loads add to it, before any rollback, with each row's capture.
-- uses: lag_rows
SELECT *, NULL::BIGINT AS capture_id, 'sync' AS report, 0 AS turn FROM sync_history
UNION ALL
SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off,
       capture_id, report, turn
FROM lag_rows
WHERE on_own_feed
