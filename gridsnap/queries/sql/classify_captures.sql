-- uses: page_outcomes, checked_rows
SELECT capture_id, o.portal_id, o.report, outcome, count(row_no) AS cell_rows
FROM page_outcomes o LEFT JOIN checked_rows USING (capture_id)
GROUP BY ALL
