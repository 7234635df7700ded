-- uses: checked_rows, page_outcomes, version_loads
WITH held AS (
    SELECT *, CASE report
               WHEN 'pos' THEN [cells[7], cells[11]]
               WHEN 'kiosk' THEN [cells[3], cells[7]]
               ELSE [cells[4], cells[5]]
           END AS texts,
           if(is_lag, cells[6], '') AS number
    FROM checked_rows
    QUALIFY defect IS NOT NULL OR (NOT is_lag AND count(defect) OVER (PARTITION BY capture_id) > 0)
), typed AS (
    SELECT *, [CASE t
        WHEN strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') THEN try_cast(t AS TIMESTAMP)
        WHEN strftime(try_strptime(t, '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M')
        THEN try_strptime(t, '%d/%m/%Y %H:%M')
    END FOR t IN texts] AS times
    FROM held
), checked AS (
    SELECT *, len(cells) >= if(is_lag, 7, 12)
              AND (texts[1] = '' OR times[1] IS NOT NULL)
              AND (texts[2] = '' OR times[2] IS NOT NULL)
              AND (number = '' OR (regexp_full_match(number, '[+-]?[0-9]+')
                                   AND try_cast(number AS BIGINT) IS NOT NULL)) AS well_formed
    FROM typed
), judged AS (
    SELECT *,
           if(is_lag, well_formed, bool_and(well_formed) OVER (PARTITION BY capture_id)) AS released
    FROM checked
)
SELECT capture_id, row_no, portal_id, report, released,
       if(released, cells[if(report = 'kiosk', 4, 1)], NULL) AS store_code,
       if(released, times[1], NULL) AS first_ts, if(released, times[2], NULL) AS second_ts,
       [name FOR name IN [
           CASE WHEN capture_id IN (
               SELECT capture_id FROM version_loads WHERE is_last AND NOT overtaken
           ) THEN report || '_versions' END,
           CASE WHEN is_lag AND upper(cells[3]) = upper(page_feed) AND NOT EXISTS (
               FROM page_outcomes f
               WHERE r.report = 'sync' AND f.report = 'sync' AND f.outcome = 'failed'
                 AND f.portal_id = r.portal_id AND f.cut_off = r.cut_off AND f.turn > r.turn
           ) THEN 'sync_history' END,
           CASE WHEN is_lag AND NOT EXISTS (
               FROM page_outcomes l
               WHERE l.report IN ('sync', 'inventory') AND l.is_load AND l.portal_id = r.portal_id
                 AND upper(l.feed) = upper(r.cells[3]) AND l.turn > r.turn
           ) THEN 'sync_staging' END
       ] IF released AND name IS NOT NULL] AS written_to
FROM judged r
