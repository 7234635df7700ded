-- Till and kiosk loads: whether each is its day's last, and whether a stored row is later.
-- uses: page_outcomes, gate_version_pages, all_versions
SELECT o.capture_id, o.report, o.portal_id, o.captured_at, o.captured_at::DATE AS day,
       turn, accepted,
       turn = max(turn) OVER (PARTITION BY o.report, o.portal_id, o.captured_at::DATE) AS is_last,
       EXISTS (
           FROM all_versions v
           WHERE v.report = o.report AND v.portal_id = o.portal_id
             AND v.day = o.captured_at::DATE AND v.loaded_at > o.captured_at
       ) AS overtaken
FROM page_outcomes o JOIN gate_version_pages USING (capture_id)
