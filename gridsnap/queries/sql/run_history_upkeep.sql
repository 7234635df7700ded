-- uses: cycle_history, page_outcomes
WITH timed AS (
    SELECT h.*, coalesce(o.landed_at < '2024-02-29 12:04:00', true) AS came_first, (
        SELECT min(f.landed_at) FROM page_outcomes f
        WHERE f.report = 'sync' AND f.outcome = 'failed' AND h.report = 'sync'
          AND f.portal_id = h.portal_id AND f.cut_off = h.cut_off AND f.turn > h.turn
    ) AS rolled_back_at
    FROM cycle_history h LEFT JOIN page_outcomes o USING (capture_id)
), undone AS (
    SELECT portal_id, max(cut_off) AS last_run
    FROM timed
    WHERE came_first AND coalesce(rolled_back_at >= '2024-02-29 12:04:00', true)
      AND upper(feed) IN ('MTRAN', 'MSTRAN')
    GROUP BY ALL
)
SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off
FROM timed LEFT JOIN undone USING (portal_id)
WHERE rolled_back_at IS NULL
  AND (came_first AND (cut_off = last_run OR cut_off < '2024-02-26 12:00:00')) IS NOT TRUE
