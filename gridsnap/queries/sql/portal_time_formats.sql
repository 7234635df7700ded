-- uses: time_cells, time_candidates
WITH readings AS MATERIALIZED (
    SELECT *, count(reading) OVER (PARTITION BY capture_id, row_no, place) > 0 AS is_read
    FROM (
        SELECT *, if(regexp_matches(text, shape), regexp_replace(text, shape, as_iso), NULL) AS iso,
               try_cast(iso AS TIMESTAMP) AS lenient,
               CASE WHEN strftime(lenient, '%Y-%m-%d %H:%M:%S') = iso THEN lenient END AS reading
        FROM time_cells, time_candidates
    )
), tested AS MATERIALIZED (
    SELECT portal_id, report, day, number, pattern,
           min(text) FILTER (is_read AND reading IS NULL) AS counterexample
    FROM readings
    GROUP BY ALL
), days AS (
    SELECT portal_id, report, day,
           coalesce(list(pattern ORDER BY number) FILTER (counterexample IS NULL), []) AS formats,
           list(counterexample ORDER BY number) AS counterexamples
    FROM tested
    GROUP BY ALL
), cells AS (
    SELECT portal_id, report, day, capture_id, row_no, place, text <> '' AND NOT is_read AS unread,
           count(DISTINCT reading) FILTER (counterexample IS NULL) > 1 AS differs
    FROM readings JOIN tested USING (portal_id, report, day, number)
    GROUP BY ALL
), verdicts AS (
    SELECT portal_id, report, day, formats, counterexamples, CASE
        WHEN formats = [] THEN 'conflict'
        WHEN bool_or(unread) THEN 'unreadable'
        WHEN bool_or(differs) THEN 'ambiguous'
        ELSE 'typed'
    END AS verdict
    FROM cells JOIN days USING (portal_id, report, day)
    GROUP BY portal_id, report, day, formats, counterexamples, capture_id, row_no
)
SELECT portal_id, report, day, formats, counterexamples,
       count(*) FILTER (verdict = 'typed') AS typed_rows,
       count(*) FILTER (verdict = 'ambiguous') AS ambiguous_rows,
       count(*) FILTER (verdict = 'unreadable') AS unreadable_rows,
       count(*) FILTER (verdict = 'conflict') AS conflict_rows
FROM verdicts
GROUP BY ALL
