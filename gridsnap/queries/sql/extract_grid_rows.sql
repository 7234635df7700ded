-- uses: unique_captures, page_rows
SELECT capture_id, row_no, report, cells
FROM page_rows JOIN unique_captures USING (capture_id)
WHERE cells <> []
