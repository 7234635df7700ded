-- uses: page_outcomes, version_loads, pos_rows, kiosk_rows
WITH flags AS (
    SELECT capture_id, store_code, program, version
    FROM (FROM pos_rows UNION ALL BY NAME FROM kiosk_rows)
    WHERE store_code <> '' AND upper(status) = 'TIDAK OK'
), dialogs AS (
    SELECT d.capture_id, d.portal_id, d.report, d.captured_at, d.alert_text,
           arg_max(w.capture_id, w.turn) FILTER (w.turn < d.turn) AS before_capture_id,
           arg_min(w.capture_id, w.turn) FILTER (w.turn > d.turn) AS after_capture_id
    FROM page_outcomes d
    LEFT JOIN (FROM version_loads WHERE accepted) w
      ON w.portal_id = d.portal_id AND w.report = d.report AND w.day = d.captured_at::DATE
    WHERE d.outcome = 'alert'
    GROUP BY ALL
), counted AS (
    SELECT *, CASE WHEN before_capture_id IS NOT NULL AND after_capture_id IS NOT NULL THEN (
        SELECT count(DISTINCT store_code)
        FROM flags b JOIN flags a USING (store_code, program, version)
        WHERE b.capture_id = before_capture_id AND a.capture_id = after_capture_id
    ) END AS still_outdated
    FROM dialogs
)
SELECT *, CASE WHEN still_outdated IS NULL THEN 'unknown'
               WHEN still_outdated > 0 THEN 'contradicted' ELSE 'plausible' END AS verdict
FROM counted
