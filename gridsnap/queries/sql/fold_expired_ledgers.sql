-- uses: page_outcomes
WITH finished AS (
    SELECT 'outcome_ledger' AS ledger, captured_at, false AS still_decides FROM page_outcomes
    UNION ALL
    SELECT 'load_ledger', captured_at,
           (report = 'sync' AND outcome = 'failed' AND cut_off IS NOT NULL)
           OR ((is_load OR outcome = 'no_rows') AND coalesce(cut_off >= DATE '2024-02-29', true))
           OR (is_load AND turn = max(turn) FILTER (is_load) OVER (
               PARTITION BY portal_id, report, upper(feed), captured_at::DATE
           ))
    FROM page_outcomes
    WHERE report IN ('sync', 'inventory')
)
SELECT ledger, captured_at::DATE AS day,
       count(*) FILTER (captured_at >= DATE '2024-02-29' OR still_decides) AS entries,
       count(*) - entries AS folded
FROM finished
GROUP BY 1, 2
