-- uses: snapshot_rows
WITH lines AS (
    SELECT portal_id, store_code, loaded_at, max(upper(link_type)) AS line
    FROM kiosk_versions
    WHERE link_type <> ''
    GROUP BY ALL
)
SELECT coalesce(line, 'UNKNOWN') AS link_type, feed, count(*) AS row_count,
       count(DISTINCT r.store_code) AS stores, median(lag_minutes) AS median_lag
FROM snapshot_rows r
ASOF LEFT JOIN lines l
  ON r.portal_id = l.portal_id AND r.store_code = l.store_code AND r.cut_off >= l.loaded_at
WHERE r.store_code <> ''
GROUP BY ALL
