-- uses: unique_captures
WITH dialogs AS (
    FROM unique_captures
    WHERE report IN ('pos', 'kiosk') AND fetch_error IS NULL AND alert_text IS NOT NULL
)
SELECT * FROM all_clear m
WHERE upper(check_status) IS DISTINCT FROM 'AMAN' OR NOT EXISTS (
    FROM dialogs d
    WHERE d.portal_id = m.portal_id AND d.report = m.report
      AND d.captured_at::DATE = m.loaded_at::DATE
)
UNION ALL
SELECT portal_id, report, captured_at, 'AMAN', 'DONE' FROM dialogs
