-- uses: all_versions
SELECT report, v.portal_id, store_code, v.warehouse_code, region, program, version, build_ts,
       status, seen_at, loaded_at
FROM all_versions v LEFT JOIN stores USING (store_code)
WHERE outdated
