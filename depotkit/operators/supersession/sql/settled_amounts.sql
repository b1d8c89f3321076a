-- What the ledger must hold for each candidate with a target: the old row's measures, or nothing.
SELECT u.inv_period_usage_uid, c.sub_inv_mast_uid,
       if(link_mode = 'N', 0, coalesce(u.inv_period_usage, 0)) AS usage_copied,
       if(link_mode = 'N', 0, coalesce(u.number_of_orders, 0)) AS orders_copied,
       if(link_mode = 'N', 0, coalesce(u.number_of_hits, 0)) AS hits_copied,
       if(link_mode = 'N', 0, coalesce(u.filtered_usage, 0)) AS filtered_usage_copied
FROM ${supersession_candidates} c
LEFT JOIN ${usage_key_backfill} b USING (old_usage_uid, sub_inv_mast_uid)
JOIN inv_period_usage u ON u.inv_period_usage_uid = c.old_usage_uid
WHERE coalesce(c.target_usage_uid, b.target_usage_uid) IS NOT NULL
