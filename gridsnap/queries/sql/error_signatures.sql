-- uses: unique_captures
SELECT report, regexp_replace(split_part(fetch_error, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
       count(*) AS failures, count(DISTINCT portal_id) AS portals,
       min(captured_at) AS first_at, max(captured_at) AS last_at,
       min(capture_id) AS example_capture_id
FROM unique_captures
WHERE fetch_error IS NOT NULL
GROUP BY ALL
