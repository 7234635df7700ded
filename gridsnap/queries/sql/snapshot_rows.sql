-- The history rows that belong to a snapshot.
SELECT * REPLACE (upper(feed) AS feed), cut_off::DATE AS day
FROM sync_history
WHERE cut_off IS NOT NULL
