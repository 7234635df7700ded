-- uses: cycle_history, carry_forward_snapshots, page_outcomes
SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off, carried
FROM (
    SELECT *, false AS carried FROM cycle_history
    UNION ALL BY NAME
    SELECT c.*, report, turn, true AS carried
    FROM carry_forward_snapshots c JOIN page_outcomes USING (capture_id)
) h
WHERE NOT EXISTS (
    FROM page_outcomes f
    WHERE f.report = 'sync' AND f.outcome = 'failed' AND h.report = 'sync'
      AND f.portal_id = h.portal_id AND f.cut_off = h.cut_off AND f.turn > h.turn
)
