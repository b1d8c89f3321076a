WITH due AS (
    SELECT u.*, k.item_id, k.sub_inv_mast_uid, k.link_mode, k.link_mode <> 'N' AS copies
    FROM inv_period_usage u
    JOIN ${substitute_links} k USING (inv_mast_uid)
    WHERE u.location_id < 90 AND k.link_mode IN ('A', 'C', 'S', 'N')
)
SELECT due.inv_period_usage_uid AS old_usage_uid, due.sub_inv_mast_uid,
       due.inv_mast_uid AS old_inv_mast_uid, due.item_id AS old_item_id,
       due.location_id, due.demand_period, due.link_mode,
       substitute.inv_mast_uid AS new_inv_mast_uid, substitute.item_id AS new_item_id,
       (SELECT min(t.inv_period_usage_uid) FROM inv_period_usage t
        WHERE t.inv_mast_uid = substitute.inv_mast_uid AND t.location_id = due.location_id
          AND t.demand_period = due.demand_period) AS target_usage_uid,
       (if(copies, coalesce(due.inv_period_usage, 0), 0)
        - coalesce(usage_copied, 0))::DECIMAL(19, 9) AS usage_delta,
       (if(copies, coalesce(number_of_orders, 0), 0)
        - coalesce(orders_copied, 0))::DECIMAL(19, 0) AS orders_delta,
       (if(copies, coalesce(number_of_hits, 0), 0)
        - coalesce(hits_copied, 0))::DECIMAL(19, 0) AS hits_delta,
       (if(copies, coalesce(filtered_usage, 0), 0)
        - coalesce(filtered_usage_copied, 0))::DECIMAL(19, 9) AS filtered_usage_delta
FROM due
LEFT JOIN ${stored_ledger} USING (inv_period_usage_uid, sub_inv_mast_uid)
LEFT JOIN inv_mast substitute ON substitute.inv_mast_uid = due.sub_inv_mast_uid
WHERE copies
   OR greatest(abs(usage_copied), abs(orders_copied), abs(hits_copied), abs(filtered_usage_copied)) > 0
