WITH per_mode AS (
    SELECT new_inv_mast_uid AS inv_mast_uid, location_id, demand_period, link_mode,
           sum(usage_delta) AS used, sum(orders_delta) AS ordered, sum(hits_delta) AS hit,
           sum(filtered_usage_delta) AS filtered
    FROM ${supersession_candidates}
    WHERE target_usage_uid IS NULL AND link_mode <> 'N'
    GROUP BY 1, 2, 3, 4
)
SELECT (SELECT max(inv_period_usage_uid) FROM inv_period_usage)
       + row_number() OVER (ORDER BY location_id, demand_period, inv_mast_uid) AS inv_period_usage_uid,
       inv_mast_uid, location_id, demand_period,
       sum(used)::DECIMAL(19, 9) AS inv_period_usage,
       sum(used)::DECIMAL(19, 9) AS inv_period_usage_this_location,
       sum(filtered)::DECIMAL(19, 9) AS filtered_usage,
       sum(ordered)::DECIMAL(19, 0) AS number_of_orders,
       sum(hit)::DECIMAL(19, 0) AS number_of_hits,
       'Y' AS edited, TIMESTAMP '2024-07-01' AS date_created,
       TIMESTAMP '2024-07-01' AS date_last_modified, 'AutoDiscontinue' AS last_maintained_by
FROM per_mode
SEMI JOIN inv_loc USING (inv_mast_uid, location_id)
GROUP BY inv_mast_uid, location_id, demand_period
HAVING bool_or((used, ordered, hit, filtered) <> (0, 0, 0, 0))
