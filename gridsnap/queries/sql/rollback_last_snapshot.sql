SELECT * FROM sync_history h
WHERE (cut_off = (
    SELECT max(cut_off) FROM sync_history s
    WHERE s.portal_id = h.portal_id AND upper(s.feed) IN ('MTRAN', 'MSTRAN')
)) IS NOT TRUE
