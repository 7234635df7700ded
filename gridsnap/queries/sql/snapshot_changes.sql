-- uses: snapshot_sequence
WITH compared AS (
    SELECT *, coalesce(lag(codes) OVER (PARTITION BY portal_id, feed ORDER BY cut_off), [])
              AS before
    FROM snapshot_sequence
)
SELECT portal_id, feed, cut_off, previous_cut_off,
       len(codes) - len(list_intersect(codes, before)) AS newly_behind,
       len(list_intersect(codes, before)) AS still_behind,
       len(before) - still_behind AS recovered
FROM compared
