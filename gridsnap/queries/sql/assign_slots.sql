-- uses: unique_captures
WITH slotted AS (
    SELECT capture_id, report, cut_off AS own_cut_off, captured_at, (
        SELECT max(c.captured_at::DATE + to_minutes(slot_minute))
        FROM portals p JOIN timetable_slots s USING (timetable)
        WHERE p.portal_id = c.portal_id AND s.report = c.report
          AND c.captured_at::DATE + to_minutes(slot_minute) <= c.captured_at
    ) AS slot_ts
    FROM unique_captures c
)
SELECT capture_id, slot_ts,
       coalesce(own_cut_off, if(report IN ('sync', 'inventory'), slot_ts, NULL)) AS cut_off,
       strftime(cut_off, '%Y-%m-%d %H:%M:%S') AS cut_off_label,
       hour(captured_at) BETWEEN 7 AND 16 AS in_active_hours
FROM slotted
