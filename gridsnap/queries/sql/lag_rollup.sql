-- uses: snapshot_rows
WITH placed AS (
    SELECT r.*, coalesce(s.region, 'UNKNOWN') AS region
    FROM snapshot_rows r LEFT JOIN stores s USING (store_code)
    WHERE store_code <> ''
)
SELECT day, feed,
       CASE grouping(region, warehouse_code)
           WHEN 0 THEN 'warehouse' WHEN 1 THEN 'region' ELSE 'total'
       END AS level,
       region, warehouse_code, count(*) AS row_count, count(DISTINCT store_code) AS stores,
       avg(lag_minutes) AS avg_lag, max(lag_minutes) AS max_lag
FROM placed
GROUP BY day, feed, ROLLUP (region, warehouse_code)
