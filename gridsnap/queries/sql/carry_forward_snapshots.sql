-- uses: page_outcomes, staged_rows
SELECT c.capture_id, source_capture_id, c.portal_id, store_code, warehouse_code, s.feed,
       trx_ts, server_ts, lag_minutes, c.cut_off
FROM page_outcomes c
JOIN staged_rows s ON s.portal_id = c.portal_id AND upper(s.feed) = upper(c.feed)
WHERE c.report IN ('sync', 'inventory') AND c.outcome = 'no_rows'
  AND s.came < c.turn AND (s.went IS NULL OR s.went > c.turn)
