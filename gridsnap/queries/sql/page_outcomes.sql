-- Each capture with its outcome and its turn in capture order.
-- uses: unique_captures, page_grids, page_rows
SELECT *, outcome IN ('header_only', 'data') AS is_load,
       row_number() OVER (ORDER BY captured_at, capture_id) AS turn
FROM (
    SELECT * EXCLUDE (html), CASE
        WHEN fetch_error IS NOT NULL THEN 'failed'
        WHEN report IN ('pos', 'kiosk') AND alert_text IS NOT NULL THEN 'alert'
        WHEN capture_id NOT IN (SELECT capture_id FROM page_grids) THEN 'no_grid'
        WHEN capture_id NOT IN (SELECT capture_id FROM page_rows) THEN 'no_rows'
        WHEN capture_id IN (SELECT capture_id FROM page_rows WHERE cells <> []) THEN 'data'
        ELSE 'header_only'
    END AS outcome
    FROM unique_captures
)
