WITH incoming AS (
    SELECT sub_inv_mast_uid AS inv_mast_uid, location_id, demand_period, usage_copied, hits_copied
    FROM inv_period_usage JOIN ${stored_ledger} USING (inv_period_usage_uid)
)
SELECT inv_period_usage_uid, u.inv_mast_uid, u.location_id, u.demand_period,
       count(i.inv_mast_uid) AS source_count,
       coalesce(sum(usage_copied), 0) AS inherited_usage,
       min(u.inv_period_usage) - inherited_usage AS own_usage,
       coalesce(sum(hits_copied), 0) AS inherited_hits,
       min(number_of_hits) - inherited_hits AS own_hits
FROM inv_period_usage u
LEFT JOIN incoming i USING (inv_mast_uid, location_id, demand_period)
GROUP BY 1, 2, 3, 4
