-- uses: page_errors
SELECT capture_id, row_no, concat_ws(':', kind, capture_id, row_no) AS alert_id,
       portal_id, report, kind, logged_at, title,
       title || chr(10) || CASE kind
           WHEN 'failed' THEN 'An error occurred: '
           WHEN 'alert' THEN 'Alert: '
           WHEN 'no_grid' THEN 'Element not found: '
           ELSE 'Database error: '
       END || detail AS text
FROM page_errors JOIN alert_routes USING (report, kind)
