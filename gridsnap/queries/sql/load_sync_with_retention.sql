-- uses: page_outcomes, lag_rows
WITH accepted AS (
    FROM page_outcomes
    WHERE report = 'sync' AND is_load AND hour(coalesce(cut_off, captured_at)) BETWEEN 7 AND 16
), horizons AS (
    SELECT portal_id, date_trunc('second', max(captured_at)) - INTERVAL 30 DAY AS horizon
    FROM accepted
    GROUP BY ALL
)
SELECT * EXCLUDE (horizon)
FROM (
    SELECT * FROM sync_history
    UNION ALL
    SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes,
           date_trunc('second', captured_at)
    FROM lag_rows SEMI JOIN accepted USING (capture_id)
) LEFT JOIN horizons USING (portal_id)
WHERE (cut_off < horizon) IS NOT TRUE
