-- uses: staged_rows
SELECT * EXCLUDE (source_capture_id, came, went) FROM staged_rows WHERE went IS NULL
