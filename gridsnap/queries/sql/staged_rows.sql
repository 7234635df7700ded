-- Every row that was ever staged, with the turns at which it came and went.
-- uses: page_outcomes, lag_rows
SELECT *, (
    SELECT min(l.turn) FROM page_outcomes l
    WHERE l.report IN ('sync', 'inventory') AND l.is_load
      AND l.portal_id = s.portal_id AND upper(l.feed) = upper(s.feed) AND l.turn > s.came
) AS went
FROM (
    SELECT *, NULL AS source_capture_id, 0 AS came FROM sync_staging
    UNION ALL
    SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, status,
           capture_id, turn
    FROM lag_rows
) s
