-- uses: page_outcomes, lag_rows
WITH winners AS (
    SELECT portal_id, upper(feed) AS feed_key, cut_off, arg_max(capture_id, turn) AS capture_id
    FROM page_outcomes
    WHERE report IN ('sync', 'inventory') AND is_load AND feed IS NOT NULL AND cut_off IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM sync_history h
WHERE NOT EXISTS (
    FROM winners w
    WHERE w.portal_id = h.portal_id AND w.feed_key = upper(h.feed) AND w.cut_off = h.cut_off
)
UNION ALL
SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off
FROM lag_rows SEMI JOIN winners USING (capture_id)
WHERE on_own_feed
