-- uses: page_errors
SELECT * EXCLUDE (detail),
       CASE kind
           WHEN 'failed' THEN 'An error occurred: '
           WHEN 'alert' THEN 'Alert found: '
           WHEN 'no_grid' THEN 'Element not found: '
           ELSE 'Database error: '
       END || detail AS message,
       replace(strftime(logged_at, '%Y-%m-%d %H:%M:%S.%f: '), '.000000', '') || message AS log_line
FROM page_errors
