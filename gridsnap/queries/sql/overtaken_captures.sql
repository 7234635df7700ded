-- uses: unique_captures
SELECT c.capture_id, c.portal_id, c.report, upper(c.feed) AS feed, c.captured_at, c.landed_at,
       max(e.captured_at) AS newest_before
FROM unique_captures c
JOIN unique_captures e
  ON e.portal_id = c.portal_id AND e.report = c.report
 AND upper(e.feed) IS NOT DISTINCT FROM upper(c.feed)
 AND e.landed_at < c.landed_at AND e.captured_at > c.captured_at
GROUP BY ALL
