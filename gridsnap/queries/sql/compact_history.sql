-- uses: snapshot_rows
SELECT * EXCLUDE (day), count(*) OVER (PARTITION BY portal_id, feed, cut_off, store_code) AS copies
FROM snapshot_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY portal_id, feed, cut_off, store_code
    ORDER BY server_ts DESC NULLS LAST, lag_minutes DESC NULLS LAST, trx_ts DESC NULLS LAST,
             warehouse_code DESC
)
