-- uses: page_outcomes, page_rows
WITH headers AS (
    SELECT capture_id, portal_id, report, labels AS header
    FROM page_outcomes JOIN page_rows USING (capture_id)
    WHERE is_load AND row_no = 0 AND labels <> []
), usual AS (
    SELECT report, header AS usual_header
    FROM headers
    GROUP BY report, header
    QUALIFY row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, min(capture_id)) = 1
)
SELECT *,
       CASE
           WHEN len(header) <> len(usual_header) THEN 'width'
           WHEN list_sort(header) = list_sort(usual_header) THEN 'order'
           ELSE 'labels'
       END AS drift
FROM headers JOIN usual USING (report)
WHERE header <> usual_header
