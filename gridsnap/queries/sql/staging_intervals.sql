-- uses: staged_rows, page_outcomes
SELECT s.* EXCLUDE (source_capture_id, came, went), source_capture_id AS capture_id,
       opening.captured_at, closing.captured_at AS cleared_at, closing.capture_id AS cleared_by
FROM staged_rows s
LEFT JOIN page_outcomes opening ON opening.turn = came
LEFT JOIN page_outcomes closing ON closing.turn = went
