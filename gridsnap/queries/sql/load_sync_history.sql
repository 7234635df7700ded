-- uses: page_outcomes, lag_rows
SELECT * EXCLUDE (turn)
FROM (
    SELECT *, 0 AS turn FROM sync_history
    UNION ALL
    SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes,
           cut_off, turn
    FROM lag_rows
    WHERE report = 'sync' AND on_own_feed
) h
WHERE NOT EXISTS (
    FROM page_outcomes f
    WHERE f.report = 'sync' AND f.outcome = 'failed'
      AND f.portal_id = h.portal_id AND f.cut_off = h.cut_off AND f.turn > h.turn
)
