-- uses: build_alert_outbox
SELECT portal_id, report, kind, date_trunc('hour', logged_at) AS hour_start, title,
       count(*) AS alerts, max(logged_at) AS last_at,
       first(text ORDER BY logged_at, capture_id, row_no) AS first_text
FROM build_alert_outbox
GROUP BY ALL
