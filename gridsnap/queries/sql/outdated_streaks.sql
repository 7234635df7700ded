-- uses: all_versions
WITH audited AS (
    SELECT *, dense_rank() OVER (PARTITION BY report, portal_id ORDER BY day) AS audit_no,
           max(day) OVER (PARTITION BY report, portal_id) AS last_audit
    FROM all_versions
), grouped AS (
    SELECT *, audit_no - dense_rank() OVER (
        PARTITION BY report, portal_id, store_code, program ORDER BY day
    ) AS streak
    FROM audited
    WHERE outdated AND store_code <> ''
)
SELECT report, portal_id, store_code, program, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS audit_days, max(day) = max(last_audit) AS still_open
FROM grouped
GROUP BY report, portal_id, store_code, program, streak
