-- uses: snapshot_sequence
SELECT portal_id, feed, cut_off, len(codes) AS stores,
       count(*) OVER baseline AS baseline_snapshots,
       avg(len(codes)) OVER baseline AS baseline_mean
FROM snapshot_sequence
WINDOW baseline AS (
    PARTITION BY portal_id, feed ORDER BY cut_off
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW
)
QUALIFY baseline_snapshots >= 10
    AND len(codes) * baseline_snapshots > 3 * sum(len(codes)) OVER baseline
