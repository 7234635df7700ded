-- The well-formed rows of till loads, typed.
-- uses: checked_rows
SELECT capture_id, row_no, portal_id, cells[1] AS store_code, cells[2] AS store_name,
       cells[3] AS store_ip, cells[4] AS branch_code, cells[5] AS program, cells[6] AS version,
       try_cast(cells[7] AS TIMESTAMP) AS build_ts, cells[8] AS status, cells[9] AS description,
       cells[10] AS company, try_cast(cells[11] AS TIMESTAMP) AS reported_ts, cells[12] AS remark,
       captured_at AS loaded_at
FROM checked_rows
WHERE report = 'pos' AND defect IS NULL
