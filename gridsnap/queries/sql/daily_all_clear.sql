-- uses: mark_all_clear
SELECT portal_id, report, loaded_at::DATE AS day, max(loaded_at) AS cleared_at, count(*) AS markers
FROM mark_all_clear
WHERE check_note = 'AMAN' AND check_status = 'DONE'
GROUP BY ALL
