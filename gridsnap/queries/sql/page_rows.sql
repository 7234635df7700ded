-- Every grid row with the texts of its cells and of its header cells.
-- uses: page_elements, page_grids
WITH numbered AS (
    SELECT e.capture_id, e.opened, e.closed,
           (row_number() OVER (PARTITION BY e.capture_id ORDER BY e.opened) - 1)::INT AS row_no
    FROM page_elements e
    JOIN page_grids g ON e.capture_id = g.capture_id AND e.opened BETWEEN g.opened AND g.closed
    WHERE e.tag = 'tr'
)
SELECT r.capture_id, r.row_no,
       coalesce(list(e.text ORDER BY e.opened) FILTER (e.tag = 'td'), []) AS cells,
       coalesce(list(e.text ORDER BY e.opened) FILTER (e.tag = 'th'), []) AS labels
FROM numbered r
JOIN page_elements e ON e.capture_id = r.capture_id AND e.opened BETWEEN r.opened AND r.closed
GROUP BY ALL
