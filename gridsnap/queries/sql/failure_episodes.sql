-- uses: snapshot_rows, snapshot_sequence
WITH listed AS (
    SELECT portal_id, feed, store_code, cut_off, lag_minutes, next_cut_off,
           position - dense_rank() OVER (PARTITION BY portal_id, feed, store_code ORDER BY cut_off)
               AS episode
    FROM snapshot_rows JOIN snapshot_sequence USING (portal_id, feed, cut_off)
    WHERE store_code <> ''
)
SELECT portal_id, feed, store_code, min(cut_off) AS first_cut_off, max(cut_off) AS last_cut_off,
       count(DISTINCT cut_off) AS snapshots, max(lag_minutes) AS max_lag,
       arg_max_null(next_cut_off, cut_off) AS recovered_at
FROM listed
GROUP BY portal_id, feed, store_code, episode
