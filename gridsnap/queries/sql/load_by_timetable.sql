-- uses: lag_rows, assign_slots
SELECT portal_id, store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes,
       s.cut_off, slot_ts
FROM lag_rows JOIN assign_slots s USING (capture_id)
WHERE on_own_feed AND slot_ts IS NOT NULL
