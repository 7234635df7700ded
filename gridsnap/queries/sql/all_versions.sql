-- Both daily tables in one layout.
SELECT *, loaded_at::DATE AS day, upper(status) = 'TIDAK OK' AS outdated
FROM (
    SELECT 'pos' AS report, portal_id, store_code, branch_code AS warehouse_code, program, version,
           build_ts, status, reported_ts AS seen_at, loaded_at
    FROM pos_versions
    UNION ALL
    SELECT 'kiosk', portal_id, store_code, warehouse_code, program, version,
           build_ts, status, updated_ts, loaded_at
    FROM kiosk_versions
)
