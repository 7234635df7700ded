-- uses: all_versions
WITH exceptions AS (
    SELECT store_code, 'feed' AS kind, upper(feed) AS item, lag_minutes
    FROM sync_staging
    WHERE upper(status) = 'NOK'
    UNION ALL
    SELECT store_code, report, program, NULL
    FROM all_versions
    QUALIFY outdated AND day = max(day) OVER (PARTITION BY report, portal_id)
)
SELECT store_code, region, store_name,
       coalesce(list_sort(list(DISTINCT item) FILTER (kind = 'feed')), []) AS feeds,
       coalesce(list_sort(list(DISTINCT item) FILTER (kind = 'pos')), []) AS pos_programs,
       coalesce(list_sort(list(DISTINCT item) FILTER (kind = 'kiosk')), []) AS kiosk_programs,
       max(lag_minutes) AS max_lag
FROM stores JOIN exceptions USING (store_code)
WHERE region IN ('R01', 'R02')
GROUP BY ALL
