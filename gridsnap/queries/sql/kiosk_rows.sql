-- The well-formed rows of kiosk loads, typed.
-- uses: checked_rows
SELECT capture_id, row_no, portal_id, cells[1] AS program, cells[2] AS version,
       try_cast(cells[3] AS TIMESTAMP) AS build_ts, cells[4] AS store_code, cells[5] AS status,
       cells[6] AS remark, try_cast(cells[7] AS TIMESTAMP) AS updated_ts, cells[8] AS updated_by,
       cells[9] AS link_type, cells[10] AS warehouse_code, cells[11] AS company,
       cells[12] AS description, captured_at AS loaded_at
FROM checked_rows
WHERE report = 'kiosk' AND defect IS NULL
