-- Everything that went wrong, before it is worded.
-- uses: page_outcomes, checked_rows, gate_version_pages
WITH described AS (
    SELECT *, printf('row %d has a wrong %s: %s', row_no, defect, to_json(cells)::VARCHAR) AS detail
    FROM checked_rows
    WHERE defect IS NOT NULL
)
SELECT capture_id, NULL::INT AS row_no, portal_id, report, outcome AS kind,
       captured_at AS logged_at,
       CASE outcome
           WHEN 'failed' THEN fetch_error
           WHEN 'alert' THEN alert_text
           ELSE 'the page has no ' || report || ' grid'
       END AS detail
FROM page_outcomes
WHERE outcome IN ('failed', 'alert', 'no_grid')
UNION ALL
SELECT capture_id, row_no, portal_id, report, 'row_rejected', captured_at, detail
FROM described
WHERE is_lag
UNION ALL
SELECT g.capture_id, NULL, g.portal_id, g.report, 'batch_rejected', captured_at,
       printf('%d of %d rows are malformed; %s', malformed_rows, row_count, detail)
FROM gate_version_pages g
JOIN described d ON d.capture_id = g.capture_id AND d.row_no = g.first_bad_row_no
