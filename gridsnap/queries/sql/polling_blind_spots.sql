-- uses: lag_rows
WITH rated AS (
    SELECT DISTINCT reading_id, portal_id, store_code, upper(feed) AS feed, server_ts,
           upper(status) = 'OK' AS ok
    FROM feed_status
    WHERE store_code <> '' AND server_ts IS NOT NULL AND upper(status) IN ('OK', 'NOK')
), placed AS (
    SELECT *, sum(ok::INT) OVER series AS stretch,
           coalesce(lag(server_ts) OVER series, server_ts::DATE) AS since,
           coalesce(lead(server_ts) OVER series, server_ts::DATE + 1) AS until
    FROM rated
    WINDOW series AS (PARTITION BY portal_id, store_code, feed ORDER BY server_ts, reading_id)
), outages AS (
    SELECT first(reading_id ORDER BY server_ts, reading_id) AS first_reading_id,
           portal_id, store_code, feed, min(server_ts) AS first_nok_at, count(*) AS readings,
           min(since) AS window_start, max(until) AS window_end
    FROM placed
    WHERE NOT ok
    GROUP BY portal_id, store_code, feed, stretch
)
SELECT o.*, count(DISTINCT r.capture_id) AS pages, min(r.captured_at) AS first_listed_at
FROM outages o
LEFT JOIN (FROM lag_rows WHERE upper(status) = 'NOK') r
  ON r.portal_id = o.portal_id AND r.store_code = o.store_code AND upper(r.feed) = o.feed
 AND r.captured_at >= window_start AND r.captured_at < window_end
GROUP BY ALL
