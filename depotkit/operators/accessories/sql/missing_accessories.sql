WITH counted AS (
    SELECT *, coalesce(qty_ordered, 0) - coalesce(qty_cancelled, 0) AS net
    FROM ${order_lines} WHERE is_live AND net > 0
), held AS (
    SELECT order_no, inv_mast_uid AS accessory_uid, sum(net) AS held_qty FROM counted GROUP BY 1, 2
)
SELECT order_no, accessory_uid, customer_id, count(*) AS parent_lines,
       coalesce(sum(quantity), 0) AS qty_required, coalesce(min(held_qty), 0) AS qty_on_order,
       qty_required - qty_on_order AS qty_missing
FROM counted
JOIN ${accessory_links} ON parent_uid = inv_mast_uid AND required
LEFT JOIN held USING (order_no, accessory_uid)
GROUP BY 1, 2, 3
HAVING qty_missing > 0
