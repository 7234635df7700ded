-- uses: all_versions
WITH due AS (
    SELECT DISTINCT portal_id, report,
           unnest(generate_series(DATE '2024-01-23', DATE '2024-02-27', INTERVAL 1 DAY))::DATE
               AS day
    FROM portals JOIN timetable_slots USING (timetable)
    WHERE report IN ('pos', 'kiosk')
), listed AS (
    SELECT portal_id, report, day, max(loaded_at) AS listed_at,
           count(DISTINCT store_code) FILTER (outdated AND store_code <> '') AS stores
    FROM all_versions
    GROUP BY ALL
), cleared AS (
    SELECT portal_id, report, loaded_at::DATE AS day, max(loaded_at) AS cleared_at
    FROM all_clear
    WHERE check_note = 'AMAN' AND check_status = 'DONE'
    GROUP BY ALL
)
SELECT portal_id, report, day, coalesce(stores, 0) AS outdated_stores, cleared_at,
       CASE
           WHEN cleared_at IS NOT NULL AND (listed_at > cleared_at) IS NOT TRUE THEN 'all_clear'
           WHEN outdated_stores > 0 THEN 'outdated'
           WHEN listed_at IS NOT NULL THEN 'clean'
           ELSE 'unchecked'
       END AS verdict
FROM due
LEFT JOIN listed USING (portal_id, report, day)
LEFT JOIN cleared USING (portal_id, report, day)
