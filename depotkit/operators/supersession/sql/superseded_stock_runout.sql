WITH branches AS (
    SELECT inv_mast_uid, sum(qty_on_hand) AS stock, count(*) FILTER (qty_on_hand > 0) AS stocked,
           abs(sum(qty_on_hand)) + abs(sum(qty_backordered)) + abs(sum(qty_allocated))
           + abs(sum(qty_in_process)) + abs(sum(qty_in_transit)) AS anything
    FROM inv_loc WHERE location_id < 90 GROUP BY 1
), damaged AS (
    SELECT inv_mast_uid, sum(qty_on_hand) AS spoilt FROM inv_loc WHERE location_id >= 90 GROUP BY 1
), recent AS (
    SELECT inv_mast_uid, sum(u.inv_period_usage) AS used FROM inv_period_usage u
    WHERE location_id < 90 AND demand_period BETWEEN 202401 AND 202406 GROUP BY 1
)
SELECT inv_mast_uid, item_id, coalesce(anything = 0, false) AS stocked_out,
       coalesce(stock, 0) AS on_hand, coalesce(spoilt, 0) AS damaged_on_hand,
       coalesce(stocked, 0) AS locations_with_stock,
       on_hand::DOUBLE * suppliers[1].unit_cost AS stock_value, coalesce(used, 0) AS recent_usage,
       CASE WHEN stock > 0 AND used > 0 THEN 6 * stock / used END AS months_left
FROM inv_mast
LEFT JOIN branches USING (inv_mast_uid)
LEFT JOIN damaged USING (inv_mast_uid)
LEFT JOIN recent USING (inv_mast_uid)
WHERE inv_mast_uid IN (SELECT inv_mast_uid FROM ${substitute_links} WHERE link_mode IN ('A', 'S'))
