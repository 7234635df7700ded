-- uses: page_outcomes, checked_rows
SELECT portal_id, report, captured_at::DATE AS day, count(*) AS attempts,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'alert') AS alert,
       count(*) FILTER (outcome = 'no_grid') AS no_grid,
       count(*) FILTER (outcome = 'no_rows') AS no_rows,
       count(*) FILTER (outcome = 'header_only') AS header_only,
       count(*) FILTER (outcome = 'data') AS data,
       coalesce(sum(defects), 0)::BIGINT AS malformed_rows,
       max(epoch_us(captured_at) - epoch_us(cut_off)) / 1e6 AS longest_run_seconds,
       max(epoch_us(landed_at) - epoch_us(captured_at)) / 1e6 AS longest_transit_seconds
FROM page_outcomes
LEFT JOIN (SELECT capture_id, count(defect) AS defects FROM checked_rows GROUP BY ALL)
    USING (capture_id)
GROUP BY ALL
