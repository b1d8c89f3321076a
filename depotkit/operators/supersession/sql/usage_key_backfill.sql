SELECT c.old_usage_uid, c.sub_inv_mast_uid, c.new_inv_mast_uid, c.location_id, c.demand_period,
       i.inv_period_usage_uid AS target_usage_uid
FROM ${supersession_candidates} c
LEFT JOIN ${usage_inserts} i
    ON i.inv_mast_uid = c.new_inv_mast_uid AND i.location_id = c.location_id
   AND i.demand_period = c.demand_period
WHERE c.target_usage_uid IS NULL
