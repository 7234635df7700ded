-- uses: page_outcomes, lag_rows
WITH winners AS (
    SELECT portal_id, arg_max(capture_id, turn) AS capture_id
    FROM page_outcomes
    WHERE report = 'sync' AND is_load
    GROUP BY ALL
)
SELECT * FROM sync_staging ANTI JOIN winners USING (portal_id)
UNION ALL
SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, status
FROM lag_rows SEMI JOIN winners USING (capture_id)
