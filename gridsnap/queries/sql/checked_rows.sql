-- The rows with cells of every load, and why each is malformed, if it is.
-- uses: page_outcomes, page_rows
WITH laid_out AS (
    SELECT capture_id, portal_id, report, feed AS page_feed, cut_off, captured_at, turn,
           row_no, cells,
           report IN ('sync', 'inventory') AS is_lag,
           CASE report
               WHEN 'pos' THEN [cells[7], cells[11]]
               WHEN 'kiosk' THEN [cells[3], cells[7]]
               ELSE [cells[4], cells[5]]
           END AS times,
           if(is_lag, cells[6], '') AS number
    FROM page_outcomes JOIN page_rows USING (capture_id)
    WHERE is_load AND cells <> []
)
SELECT * EXCLUDE (times, number),
       CASE
           WHEN len(cells) <> if(is_lag, 7, 12) THEN 'width'
           WHEN [t FOR t IN times
                 IF t <> coalesce(strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '')]
                <> [] THEN 'type'
           WHEN number <> '' AND (NOT regexp_full_match(number, '[+-]?[0-9]+')
                                  OR try_cast(number AS BIGINT) IS NULL) THEN 'type'
       END AS defect
FROM laid_out
