-- uses: snapshot_rows
SELECT warehouse_code,
       row_number() OVER (PARTITION BY warehouse_code ORDER BY snapshots DESC, store_code)::INT
           AS position,
       store_code, snapshots, days, max_lag
FROM (
    SELECT warehouse_code, store_code, count(DISTINCT (portal_id, feed, cut_off)) AS snapshots,
           count(DISTINCT day) AS days, max(lag_minutes) AS max_lag
    FROM snapshot_rows
    WHERE store_code <> '' AND warehouse_code <> ''
    GROUP BY ALL
)
QUALIFY position <= 10
