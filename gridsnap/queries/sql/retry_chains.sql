-- uses: unique_captures
WITH attempts AS (
    SELECT capture_id, portal_id, report, upper(c.feed) AS feed, captured_at, fetch_error,
           row_number() OVER series AS turn,
           count(*) FILTER (fetch_error IS NULL) OVER series AS successes,
           lead(capture_id) OVER series AS next_id,
           lead(captured_at) OVER series AS next_at
    FROM unique_captures c
    WINDOW series AS (
        PARTITION BY portal_id, report, upper(c.feed) ORDER BY captured_at, capture_id
    )
)
SELECT arg_min(capture_id, turn) AS first_capture_id, portal_id, report, feed,
       min(captured_at) AS started_at, count(*) AS failures,
       arg_max_null(next_id, turn) AS recovery_capture_id,
       arg_max_null(next_at, turn) AS recovered_at
FROM attempts
WHERE fetch_error IS NOT NULL
GROUP BY portal_id, report, feed, successes
