WITH stamped AS (
    SELECT *, regexp_extract(line, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{6})?): ', 1) AS stamp,
           try_strptime(stamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS started_at
    FROM error_lines
), attached AS (
    SELECT portal_id, line_no AS position, started_at,
           if(started_at IS NULL, line, substr(line, length(stamp) + 3)) AS text,
           max(line_no) FILTER (started_at IS NOT NULL)
               OVER (PARTITION BY portal_id ORDER BY line_no) AS entry_no
    FROM stamped
), entries AS (
    SELECT portal_id, entry_no AS line_no, max(started_at) AS logged_at,
           string_agg(text, chr(10) ORDER BY position) AS message, count(*) AS line_count
    FROM attached
    WHERE entry_no IS NOT NULL
    GROUP BY ALL
)
SELECT portal_id, line_no, logged_at,
       CASE
           WHEN message LIKE 'An error occurred%' THEN 'failed'
           WHEN message LIKE 'Database error%' THEN 'rejected'
           WHEN message LIKE 'Alert found%' THEN 'alert'
           WHEN message LIKE 'Element not found%' THEN 'no_grid'
           ELSE 'other'
       END AS kind,
       message, line_count
FROM entries
