-- uses: snapshot_rows, all_versions
WITH behind AS (
    SELECT portal_id, store_code, day, count(DISTINCT (feed, cut_off)) AS listings,
           max(lag_minutes) AS max_lag
    FROM snapshot_rows
    GROUP BY ALL
), programs AS (
    SELECT portal_id, store_code, day,
           count(DISTINCT program) FILTER (report = 'pos') AS pos,
           count(DISTINCT program) FILTER (report = 'kiosk') AS kiosk
    FROM all_versions
    WHERE outdated
    GROUP BY ALL
), runs AS (
    SELECT portal_id, day, count(DISTINCT (feed, cut_off)) AS taken FROM snapshot_rows GROUP BY ALL
)
SELECT portal_id, store_code, day, region, coalesce(listings, 0) AS listed,
       listed / taken AS listed_share, max_lag,
       coalesce(pos, 0) AS pos_outdated, coalesce(kiosk, 0) AS kiosk_outdated
FROM (FROM behind FULL JOIN programs USING (portal_id, store_code, day))
LEFT JOIN runs USING (portal_id, day)
LEFT JOIN (SELECT store_code, region FROM stores) USING (store_code)
WHERE store_code <> ''
