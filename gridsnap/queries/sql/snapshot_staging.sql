SELECT * FROM sync_history WHERE cut_off::DATE = DATE '2024-02-27'
UNION ALL
SELECT * EXCLUDE (status), TIMESTAMP '2024-02-27 12:45:00' FROM sync_staging
