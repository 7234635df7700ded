-- uses: staging_intervals
SELECT * EXCLUDE (captured_at, cleared_at, cleared_by)
FROM staging_intervals
WHERE coalesce(captured_at <= TIMESTAMP '2024-02-28 12:00:00', true)
  AND coalesce(cleared_at > TIMESTAMP '2024-02-28 12:00:00', true)
