WITH RECURSIVE edges AS ${active_links},
reach AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
), mutual AS (SELECT src, dst FROM reach INTERSECT SELECT dst, src FROM reach)
SELECT m.src AS inv_mast_uid, item_id, min(m.dst) AS cycle_id, count(*) AS cycle_size,
       list(e.dst ORDER BY e.dst) FILTER (e.dst IS NOT NULL) AS next_uids
FROM mutual m
LEFT JOIN edges e USING (src, dst)
JOIN inv_mast ON inv_mast.inv_mast_uid = m.src
GROUP BY 1, 2
