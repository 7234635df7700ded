WITH latest AS (
    SELECT DISTINCT ON (store_code) store_code, cut_off AS last_seen_at, portal_id, warehouse_code
    FROM sync_history
    WHERE store_code <> '' AND warehouse_code <> '' AND cut_off IS NOT NULL
    ORDER BY cut_off DESC, portal_id DESC, warehouse_code DESC
)
SELECT l.*, s.portal_id AS listed_portal_id, s.warehouse_code AS listed_warehouse_code,
       CASE
           WHEN s.store_code IS NULL THEN 'unlisted'
           WHEN s.portal_id <> l.portal_id THEN 'portal'
           WHEN s.warehouse_code IS DISTINCT FROM l.warehouse_code THEN 'warehouse'
       END AS drift
FROM latest l LEFT JOIN stores s ON s.store_code = l.store_code
WHERE drift IS NOT NULL
