-- uses: page_outcomes, page_rows
WITH loads AS (
    SELECT capture_id, portal_id, upper(o.feed) AS feed, captured_at, turn,
           list(cells ORDER BY row_no) FILTER (cells <> []) AS content
    FROM page_outcomes o JOIN page_rows USING (capture_id)
    WHERE is_load AND report IN ('sync', 'inventory') AND o.feed IS NOT NULL
    GROUP BY ALL
), grouped AS (
    SELECT *, row_number() OVER (PARTITION BY portal_id, feed ORDER BY turn)
              - row_number() OVER (PARTITION BY portal_id, feed, content ORDER BY turn) AS stretch
    FROM loads
)
SELECT arg_min(capture_id, turn) AS first_capture_id, portal_id, feed,
       min(captured_at) AS first_at, max(captured_at) AS last_at,
       count(*) AS pages, len(content) AS cell_rows
FROM grouped
WHERE content IS NOT NULL
GROUP BY portal_id, feed, content, stretch
HAVING count(*) > 1
