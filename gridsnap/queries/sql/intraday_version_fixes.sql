-- uses: version_loads, pos_rows, kiosk_rows
WITH loads AS (
    SELECT *, lead(captured_at) OVER (PARTITION BY report, portal_id, day ORDER BY turn) AS next_at
    FROM version_loads
    WHERE accepted
)
SELECT report, portal_id, day, store_code, program, min(captured_at) AS first_seen_at,
       max(captured_at) AS last_seen_at, arg_max_null(next_at, turn) AS gone_at
FROM (FROM pos_rows UNION ALL BY NAME FROM kiosk_rows) JOIN loads USING (capture_id, portal_id)
WHERE store_code <> '' AND upper(status) = 'TIDAK OK'
GROUP BY ALL
HAVING gone_at IS NOT NULL
