-- uses: pos_rows, gate_version_pages
SELECT * FROM pos_rows
WHERE capture_id IN (SELECT capture_id FROM gate_version_pages WHERE accepted)
