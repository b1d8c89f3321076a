WITH RECURSIVE links AS (SELECT * FROM ${accessory_links} WHERE required),
reach (parent_uid, accessory_uid, min_depth) USING KEY (parent_uid, accessory_uid) AS (
    SELECT parent_uid, accessory_uid, 1::BIGINT FROM links
    UNION ALL
    SELECT DISTINCT r.parent_uid, l.accessory_uid, r.min_depth + 1
    FROM reach r
    JOIN links l ON l.parent_uid = r.accessory_uid
    ANTI JOIN recurring.reach known
        ON known.parent_uid = r.parent_uid AND known.accessory_uid = l.accessory_uid
), looped AS (
    SELECT parent_uid FROM reach
    WHERE accessory_uid IN (SELECT parent_uid FROM reach WHERE parent_uid = accessory_uid)
), paths AS (
    SELECT parent_uid, accessory_uid, quantity FROM links ANTI JOIN looped USING (parent_uid)
    UNION ALL
    SELECT p.parent_uid, l.accessory_uid, l.quantity
    FROM paths p JOIN links l ON l.parent_uid = p.accessory_uid
)
SELECT parent_uid, accessory_uid, min_depth, total_quantity IS NULL AS has_loop, total_quantity
FROM reach
LEFT JOIN (SELECT parent_uid, accessory_uid, sum(coalesce(quantity, 0)) AS total_quantity
           FROM paths GROUP BY 1, 2) USING (parent_uid, accessory_uid)
WHERE parent_uid <> accessory_uid
