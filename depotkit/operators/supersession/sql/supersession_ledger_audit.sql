WITH entries AS (
    SELECT u.inv_mast_uid, e.sub_inv_mast_uid,
           CASE WHEN link_mode IN ('A', 'C', 'S') THEN 'active'
                WHEN link_mode = 'N' THEN 'off' ELSE 'stranded' END AS link_state,
           [coalesce(amount, 0) FOR amount IN
               [usage_copied, orders_copied, hits_copied, filtered_usage_copied]] AS copied,
           [if(link_state = 'active', coalesce(amount, 0), 0) FOR amount IN
               [u.inv_period_usage, number_of_orders, number_of_hits, filtered_usage]] AS due,
           EXISTS (SELECT 1 FROM inv_period_usage t
                   WHERE t.inv_mast_uid = e.sub_inv_mast_uid AND t.location_id = u.location_id
                     AND t.demand_period = u.demand_period) AS has_target
    FROM inv_period_usage u
    JOIN ${stored_ledger} e USING (inv_period_usage_uid)
    LEFT JOIN ${substitute_links} USING (inv_mast_uid, sub_inv_mast_uid)
)
SELECT inv_mast_uid, sub_inv_mast_uid, link_state, count(*) AS entry_count,
       sum(copied[1]) AS usage_copied, sum(due[1] - copied[1]) AS usage_outstanding,
       count(*) FILTER (due <> copied) AS stale_entries,
       count(*) FILTER (copied <> [0, 0, 0, 0] AND NOT has_target) AS targets_missing
FROM entries
GROUP BY 1, 2, 3
