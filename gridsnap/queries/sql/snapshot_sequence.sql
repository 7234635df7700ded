-- Each snapshot with its stores, its position and its neighbours.
-- uses: snapshot_rows
SELECT portal_id, feed, cut_off,
       coalesce(list(DISTINCT store_code) FILTER (store_code <> ''), []) AS codes,
       row_number() OVER series AS position,
       lag(cut_off) OVER series AS previous_cut_off,
       lead(cut_off) OVER series AS next_cut_off
FROM snapshot_rows
GROUP BY portal_id, feed, cut_off
WINDOW series AS (PARTITION BY portal_id, feed ORDER BY cut_off)
