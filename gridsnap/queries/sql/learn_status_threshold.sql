WITH tallies AS (
    SELECT upper(r.feed) AS feed, lag_minutes, upper(status) = 'NOK' AS behind, count(*) AS readings
    FROM (SELECT DISTINCT * FROM feed_status) r
    WHERE lag_minutes IS NOT NULL AND upper(status) IN ('OK', 'NOK')
    GROUP BY ALL
), tried AS (
    SELECT feed, threshold_minutes, sum(t.readings)::BIGINT AS readings,
           sum(if(NOT behind AND lag_minutes >= threshold_minutes, t.readings, 0))::BIGINT
               AS false_alarms,
           sum(if(behind AND lag_minutes < threshold_minutes, t.readings, 0))::BIGINT AS misses
    FROM (SELECT DISTINCT feed, lag_minutes AS threshold_minutes FROM tallies)
    JOIN tallies t USING (feed)
    GROUP BY ALL
)
SELECT * FROM tried
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY false_alarms + misses, threshold_minutes) = 1
