-- uses: build_error_log
SELECT portal_id,
       row_number() OVER (PARTITION BY portal_id ORDER BY logged_at, capture_id, row_no, position)
           AS line_no,
       line
FROM (
    SELECT *, generate_subscripts(lines, 1) AS position, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(log_line, '\r\n?|\n') AS lines FROM build_error_log)
)
