WITH spans AS (
    SELECT warehouse_code, upper(r.feed) AS feed, upper(r.status) AS verdict,
           lead(epoch_us(server_ts)) OVER (
               PARTITION BY portal_id, store_code, upper(r.feed) ORDER BY server_ts, reading_id
           ) - epoch_us(server_ts) AS held
    FROM (SELECT DISTINCT * FROM feed_status) r
    WHERE store_code <> '' AND server_ts IS NOT NULL AND upper(r.status) IN ('OK', 'NOK')
)
SELECT warehouse_code, feed, count(*) AS readings,
       coalesce(sum(held) FILTER (verdict = 'OK'), 0) / 1e6 AS ok_seconds,
       coalesce(sum(held) FILTER (verdict = 'NOK'), 0) / 1e6 AS nok_seconds,
       ok_seconds / nullif(ok_seconds + nok_seconds, 0) AS availability
FROM spans
GROUP BY warehouse_code, feed
