WITH replaced AS (
    SELECT inv_mast_uid, list(sub_inv_mast_uid ORDER BY sub_inv_mast_uid) AS substitute_uids,
           (SELECT greatest(sum(qty_on_hand), 0) FROM inv_loc
            WHERE inv_loc.inv_mast_uid = k.inv_mast_uid AND location_id < 90) AS on_hand
    FROM ${substitute_links} k WHERE link_mode IN ('A', 'S') GROUP BY 1
), queue AS (
    SELECT *, sum(qty_open) OVER (PARTITION BY inv_mast_uid
                                  ORDER BY order_date NULLS LAST, order_no, line_no) - on_hand AS unmet
    FROM ${customer_open_orders} JOIN replaced USING (inv_mast_uid)
)
SELECT order_no, line_no, customer_id, inv_mast_uid, qty_open, on_hand,
       (qty_open - least(unmet, qty_open))::DECIMAL(19, 9) AS qty_covered,
       least(unmet, qty_open)::DECIMAL(19, 9) AS qty_short, substitute_uids
FROM queue
WHERE unmet > 0
