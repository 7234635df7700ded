-- The texts in the two time columns of every load's rows that have their layout's width.
-- uses: checked_rows
SELECT capture_id, row_no, portal_id, report, captured_at::DATE AS day, unnest([1, 2]) AS place,
       unnest(CASE report
           WHEN 'pos' THEN [cells[7], cells[11]]
           WHEN 'kiosk' THEN [cells[3], cells[7]]
           ELSE [cells[4], cells[5]]
       END) AS text
FROM checked_rows
WHERE defect IS DISTINCT FROM 'width'
