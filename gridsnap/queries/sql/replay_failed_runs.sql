-- uses: page_outcomes, lag_rows
SELECT portal_id, upper(h.feed) AS feed, cut_off, count(*) AS row_count, max(lag_minutes) AS max_lag
FROM (
    SELECT portal_id, feed, cut_off, lag_minutes FROM sync_history
    UNION ALL
    SELECT portal_id, feed, cut_off, lag_minutes FROM lag_rows WHERE report = 'sync' AND on_own_feed
) h
WHERE upper(h.feed) NOT IN ('MTRAN', 'MSTRAN') OR NOT EXISTS (
    FROM page_outcomes f
    WHERE f.report = 'sync' AND f.outcome = 'failed'
      AND f.portal_id = h.portal_id AND f.cut_off = h.cut_off
)
GROUP BY ALL
