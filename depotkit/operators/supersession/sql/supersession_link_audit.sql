WITH links AS (SELECT * EXCLUDE (item_id) FROM ${substitute_links}),
active AS (SELECT * FROM links WHERE link_mode IN ('A', 'C', 'S')),
used AS (SELECT DISTINCT inv_mast_uid, location_id FROM inv_period_usage WHERE location_id < 90),
problems AS (
    SELECT *, 'unknown_mode' AS problem FROM links WHERE link_mode NOT IN ('A', 'C', 'S', 'N')
    UNION ALL
    SELECT *, 'self_link' FROM active WHERE inv_mast_uid = sub_inv_mast_uid
    UNION ALL
    SELECT *, 'missing_item' FROM active
    WHERE sub_inv_mast_uid NOT IN (SELECT inv_mast_uid FROM inv_mast)
    UNION ALL
    SELECT *, 'several_substitutes' FROM active QUALIFY count(*) OVER (PARTITION BY inv_mast_uid) > 1
    UNION ALL
    SELECT *, 'no_usage' FROM active ANTI JOIN used USING (inv_mast_uid)
)
SELECT inv_mast_uid, sub_inv_mast_uid, problem, link_mode, NULL::BIGINT[] AS location_ids FROM problems
UNION ALL
SELECT a.inv_mast_uid, a.sub_inv_mast_uid, 'location_missing', a.link_mode,
       list(u.location_id ORDER BY u.location_id)
FROM active a
JOIN used u USING (inv_mast_uid)
ANTI JOIN inv_loc l ON l.inv_mast_uid = a.sub_inv_mast_uid AND l.location_id = u.location_id
GROUP BY 1, 2, 4
