-- uses: unique_captures, assign_slots
WITH owed AS (
    SELECT DISTINCT portal_id, report,
           unnest(generate_series(DATE '2024-02-28', DATE '2024-03-01', INTERVAL 1 DAY))
               + to_minutes(slot_minute) AS slot_ts
    FROM portals JOIN timetable_slots USING (timetable)
), attempts AS (
    SELECT capture_id, portal_id, report, slot_ts, fetch_error
    FROM unique_captures JOIN assign_slots USING (capture_id)
)
SELECT portal_id, report, slot_ts, count(capture_id) AS failed_attempts
FROM owed LEFT JOIN attempts USING (portal_id, report, slot_ts)
GROUP BY ALL
HAVING count(capture_id) = count(fetch_error)
