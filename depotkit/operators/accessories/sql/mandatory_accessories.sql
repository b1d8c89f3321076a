SELECT order_no, line_no,
       row_number() OVER (PARTITION BY order_no, line_no ORDER BY accessory_uid) AS accessory_no,
       accessory_uid AS inv_mast_uid, parent_uid, quantity AS qty_ordered
FROM ${order_lines} l
JOIN ${accessory_links} ON parent_uid = l.inv_mast_uid
WHERE required AND l.qty_ordered > 0
UNION ALL
SELECT order_no, line_no, 0, inv_mast_uid, NULL, qty_ordered FROM ${order_lines}
