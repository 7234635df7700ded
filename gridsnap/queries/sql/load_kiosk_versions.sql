-- uses: version_loads, kiosk_rows
WITH winners AS (FROM version_loads WHERE report = 'kiosk' AND is_last AND NOT overtaken)
SELECT * FROM kiosk_versions v
WHERE NOT EXISTS (FROM winners w WHERE w.portal_id = v.portal_id AND w.day = v.loaded_at::DATE)
UNION ALL
SELECT * EXCLUDE (capture_id, row_no) FROM kiosk_rows
WHERE capture_id IN (SELECT capture_id FROM winners WHERE accepted)
