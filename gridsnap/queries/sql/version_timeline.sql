-- uses: all_versions
WITH daily AS (
    SELECT report, portal_id, store_code, program, day,
           last(v.version ORDER BY loaded_at, v.version) AS version
    FROM all_versions v
    WHERE store_code <> '' AND v.version <> ''
    GROUP BY ALL
), changes AS (
    SELECT *, lag(version) OVER (PARTITION BY report, portal_id, store_code, program ORDER BY day)
              AS previous_version
    FROM daily
    QUALIFY version IS DISTINCT FROM previous_version
)
SELECT report, portal_id, store_code, program, day AS valid_from,
       lead(day) OVER (PARTITION BY report, portal_id, store_code, program ORDER BY day)
           AS valid_to,
       version, previous_version
FROM changes
