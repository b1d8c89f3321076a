WITH RECURSIVE edges AS ${active_links},
reach (item, end_item, hops) USING KEY (item, end_item) AS (
    SELECT src, dst, 1::BIGINT FROM edges WHERE dst NOT IN (SELECT src FROM edges)
    UNION ALL
    SELECT DISTINCT e.src, r.end_item, r.hops + 1
    FROM reach r
    JOIN edges e ON e.dst = r.item
    ANTI JOIN recurring.reach known ON known.item = e.src AND known.end_item = r.end_item
)
SELECT m.inv_mast_uid, m.item_id, r.end_item AS end_inv_mast_uid, last.item_id AS end_item_id, r.hops
FROM inv_mast m
LEFT JOIN reach r ON r.item = m.inv_mast_uid
LEFT JOIN inv_mast last ON last.inv_mast_uid = r.end_item
WHERE m.inv_mast_uid IN (SELECT src FROM edges)
