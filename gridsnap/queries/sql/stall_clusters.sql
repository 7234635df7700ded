WITH RECURSIVE stops AS (
    SELECT DISTINCT portal_id, store_code, trx_ts FROM sync_history WHERE store_code <> ''
), linked AS (
    SELECT portal_id, a.store_code, b.store_code AS other
    FROM stops a JOIN stops b USING (portal_id, trx_ts)
    WHERE a.store_code <> b.store_code
    GROUP BY ALL
    HAVING count(*) >= 2
), reachable AS (
    FROM linked
    UNION
    SELECT r.portal_id, r.store_code, l.other
    FROM reachable r JOIN linked l ON l.portal_id = r.portal_id AND l.store_code = r.other
)
SELECT portal_id, store_code, min(other) AS cluster_code, count(*) AS cluster_size,
       count(l.other) AS links
FROM reachable LEFT JOIN linked l USING (portal_id, store_code, other)
GROUP BY ALL
