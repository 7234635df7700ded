-- uses: page_outcomes, checked_rows
SELECT capture_id, o.portal_id, o.report, count(row_no) AS row_count,
       count(defect) AS malformed_rows,
       min(row_no) FILTER (defect IS NOT NULL) AS first_bad_row_no,
       count(defect) = 0 AS accepted
FROM page_outcomes o LEFT JOIN checked_rows USING (capture_id)
WHERE is_load AND o.report IN ('pos', 'kiosk')
GROUP BY ALL
