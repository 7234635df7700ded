-- uses: load_sync_history, lag_rows, refresh_feed_staging, load_pos_versions, load_kiosk_versions
-- uses: mark_all_clear, build_error_log, build_alert_outbox
SELECT table_name, portal_id, moment::DATE AS day, count(*) AS row_count
FROM (
    SELECT 'sync_history' AS table_name, portal_id, cut_off AS moment FROM load_sync_history
    UNION ALL SELECT 'sync_history', portal_id, cut_off FROM lag_rows
              WHERE report = 'inventory' AND on_own_feed
    UNION ALL SELECT 'sync_staging', portal_id, NULL FROM refresh_feed_staging
    UNION ALL SELECT 'pos_versions', portal_id, loaded_at FROM load_pos_versions
    UNION ALL SELECT 'kiosk_versions', portal_id, loaded_at FROM load_kiosk_versions
    UNION ALL SELECT 'all_clear', portal_id, loaded_at FROM mark_all_clear
    UNION ALL SELECT 'error_log', portal_id, logged_at FROM build_error_log
    UNION ALL SELECT 'alerts', portal_id, logged_at FROM build_alert_outbox
)
GROUP BY ALL
