SELECT * FROM sync_history WHERE (cut_off < TIMESTAMP '2024-01-28 12:00:00') IS NOT TRUE
