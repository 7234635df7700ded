-- uses: checked_rows
SELECT capture_id, row_no, portal_id, coalesce(defect, 'feed_mismatch') AS reason, cells
FROM checked_rows
WHERE is_lag AND (defect IS NOT NULL OR upper(cells[3]) IS DISTINCT FROM upper(page_feed))
