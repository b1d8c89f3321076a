WITH baskets AS (
    SELECT order_no, inv_mast_uid, count(*) OVER (PARTITION BY inv_mast_uid) AS item_orders,
           count(DISTINCT order_no) OVER () AS all_orders
    FROM ${order_lines} WHERE is_live AND qty_ordered > 0 AND inv_mast_uid IS NOT NULL
    GROUP BY 1, 2
), pairs AS (
    SELECT p.inv_mast_uid AS parent_uid, a.inv_mast_uid AS accessory_uid,
           p.item_orders AS parent_orders, a.item_orders AS accessory_orders, count(*) AS joint_orders,
           joint_orders / parent_orders AS confidence,
           confidence / (accessory_orders / p.all_orders) AS lift
    FROM baskets p JOIN baskets a ON a.order_no = p.order_no AND a.inv_mast_uid <> p.inv_mast_uid
    GROUP BY 1, 2, 3, 4, p.all_orders
    HAVING joint_orders >= 3 AND 10 * joint_orders >= parent_orders
       AND joint_orders * p.all_orders >= 2 * parent_orders * accessory_orders
)
SELECT pairs.*,
       CASE required WHEN true THEN 'mandatory' WHEN false THEN 'optional' ELSE 'none' END AS setup
FROM pairs LEFT JOIN ${accessory_links} USING (parent_uid, accessory_uid)
