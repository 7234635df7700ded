-- uses: version_loads, all_versions, pos_rows, kiosk_rows
WITH lost AS (
    FROM version_loads WHERE is_last AND NOT accepted AND NOT overtaken
), fallbacks AS (
    SELECT report, portal_id, day, arg_max(capture_id, turn) AS capture_id
    FROM version_loads SEMI JOIN lost USING (report, portal_id, day)
    WHERE accepted
    GROUP BY ALL
    HAVING NOT arg_max(overtaken, turn)
)
SELECT report, portal_id, capture_id AS source_capture_id,
       store_code, program, version, build_ts, status, loaded_at
FROM (FROM pos_rows UNION ALL BY NAME FROM kiosk_rows) JOIN fallbacks USING (capture_id, portal_id)
UNION ALL
SELECT report, portal_id, NULL, store_code, program, version, build_ts, status, loaded_at
FROM all_versions
SEMI JOIN lost USING (report, portal_id, day)
ANTI JOIN fallbacks USING (report, portal_id, day)
