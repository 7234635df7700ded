-- uses: snapshot_rows
WITH staged AS (
    SELECT * EXCLUDE (status) REPLACE (upper(feed) AS feed) FROM sync_staging
), latest AS (
    FROM snapshot_rows QUALIFY cut_off = max(cut_off) OVER (PARTITION BY portal_id, feed)
), stored AS (
    SELECT * EXCLUDE (cut_off, day) FROM latest
)
SELECT portal_id, feed, max(cut_off) AS cut_off,
       count(*) FILTER (side = 'staged') AS staged_rows,
       count(*) FILTER (side = 'snapshot') AS snapshot_rows,
       count(*) FILTER (side = 'only staged') AS only_staged,
       count(*) FILTER (side = 'only snapshot') AS only_snapshot,
       only_staged + only_snapshot = 0 AS in_step
FROM (
    SELECT portal_id, feed, cut_off, 'snapshot' AS side FROM latest
    UNION ALL
    SELECT portal_id, feed, NULL, 'staged' FROM staged
    UNION ALL
    SELECT portal_id, feed, NULL, 'only staged' FROM (FROM staged EXCEPT ALL FROM stored)
    UNION ALL
    SELECT portal_id, feed, NULL, 'only snapshot' FROM (FROM stored EXCEPT ALL FROM staged)
)
GROUP BY portal_id, feed
