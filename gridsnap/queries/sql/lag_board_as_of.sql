-- uses: snapshot_rows
SELECT portal_id, store_code,
       max(lag_minutes) FILTER (feed = 'MTRAN') AS mtran_lag,
       max(lag_minutes) FILTER (feed = 'MSTRAN') AS mstran_lag,
       max(lag_minutes) FILTER (feed = 'STOCKOL') AS stockol_lag,
       count(DISTINCT feed)::INT AS feeds_behind
FROM (
    FROM snapshot_rows
    WHERE feed IN ('MTRAN', 'MSTRAN', 'STOCKOL') AND cut_off <= TIMESTAMP '2024-02-20 14:30:00'
    QUALIFY cut_off = max(cut_off) OVER (PARTITION BY portal_id, feed)
)
WHERE store_code <> ''
GROUP BY ALL
