-- uses: version_loads, kiosk_rows
SELECT * EXCLUDE (capture_id, row_no) FROM kiosk_rows
WHERE capture_id IN (SELECT capture_id FROM version_loads WHERE is_last)
