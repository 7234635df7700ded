-- The token range of each capture's grid.
-- uses: unique_captures, page_elements
SELECT capture_id, min(opened) AS opened, arg_min(closed, opened) AS closed
FROM page_elements JOIN unique_captures USING (capture_id)
WHERE tag = 'table' AND id = CASE report
    WHEN 'sync' THEN 'GridView35'
    WHEN 'inventory' THEN 'ContentPlaceHolder2_GridView35'
    WHEN 'pos' THEN 'GridView13'
    WHEN 'kiosk' THEN 'GridView13'
END
GROUP BY ALL
