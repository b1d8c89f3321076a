-- The net deltas of each existing usage row that a run updates.
SELECT target_usage_uid AS inv_period_usage_uid, sum(usage_delta) AS used,
       sum(orders_delta) AS ordered, sum(hits_delta) AS hit, sum(filtered_usage_delta) AS filtered
FROM ${supersession_candidates}
GROUP BY 1
HAVING (used, ordered, hit, filtered) <> (0, 0, 0, 0)
