WITH spans AS (
    FROM sync_history WHERE store_code <> '' AND warehouse_code <> '' AND trx_ts < server_ts
), open_spans AS (
    SELECT warehouse_code, store_code, moment, sum(step) AS change,
           sum(sum(step)) OVER (PARTITION BY warehouse_code, store_code ORDER BY moment) AS covering
    FROM (
        SELECT warehouse_code, store_code, trx_ts AS moment, 1 AS step FROM spans
        UNION ALL SELECT warehouse_code, store_code, server_ts, -1 FROM spans
    )
    GROUP BY warehouse_code, store_code, moment
), levels AS (
    SELECT warehouse_code, moment, lead(moment) OVER timeline AS until,
           sum(sum(sign(covering) - sign(covering - change))) OVER timeline AS stores
    FROM open_spans
    GROUP BY warehouse_code, moment
    WINDOW timeline AS (PARTITION BY warehouse_code ORDER BY moment)
), grouped AS (
    SELECT *, count(*) FILTER (stores < 5) OVER (PARTITION BY warehouse_code ORDER BY moment)
              AS lulls
    FROM levels
)
SELECT warehouse_code, min(moment) AS started_at, max(until) AS ended_at,
       max(stores)::BIGINT AS peak_stores
FROM grouped
WHERE stores >= 5
GROUP BY warehouse_code, lulls
