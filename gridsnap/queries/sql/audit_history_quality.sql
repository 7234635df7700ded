SELECT portal_id, cut_off::DATE AS day, count(*) AS row_count,
       count(*) - count(DISTINCT h) AS repeats,
       count(*) FILTER (store_code = '' OR warehouse_code = '' OR trx_ts IS NULL
                        OR server_ts IS NULL OR lag_minutes IS NULL) AS incomplete,
       count(*) FILTER (lag_minutes < 0) AS negative_lag,
       count(*) FILTER (
           abs(epoch_us(server_ts) - epoch_us(trx_ts) - lag_minutes::HUGEINT * 60000000) > 60000000
       ) AS lag_mismatch,
       count(*) FILTER (
           store_code <> '' AND store_code NOT IN (SELECT store_code FROM stores)
       ) AS unknown_store
FROM sync_history h
GROUP BY 1, 2
