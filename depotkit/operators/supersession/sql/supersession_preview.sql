WITH lossy AS (
    SELECT 'usage' AS table_name, inv_mast_uid, location_id, demand_period, true AS loses
    FROM inv_period_usage u
    JOIN ${target_additions} USING (inv_period_usage_uid)
    WHERE (u.inv_period_usage IS NULL AND used <> 0) OR (number_of_orders IS NULL AND ordered <> 0)
       OR (number_of_hits IS NULL AND hit <> 0) OR (filtered_usage IS NULL AND filtered <> 0)
)
SELECT table_name || '_' || change_type AS planned_action, inv_mast_uid, location_id,
       demand_period // 100 AS year_for_period, demand_period % 100 AS period_no, sub_inv_mast_uid,
       item_id, item_desc, usage_qty, order_count, hit_count, filtered_usage,
       loses IS NOT NULL AS loses_delta
FROM ${supersession_run}
LEFT JOIN inv_mast USING (inv_mast_uid)
LEFT JOIN lossy USING (table_name, inv_mast_uid, location_id, demand_period)
WHERE planned_action IN ('usage_insert', 'usage_update', 'ledger_insert')
