SELECT u.* EXCLUDE (ledger) REPLACE (
    (u.inv_period_usage + used)::DECIMAL(19, 9) AS inv_period_usage,
    (u.inv_period_usage_this_location + used)::DECIMAL(19, 9) AS inv_period_usage_this_location,
    (u.filtered_usage + filtered)::DECIMAL(19, 9) AS filtered_usage,
    (u.number_of_orders + ordered)::DECIMAL(19, 0) AS number_of_orders,
    (u.number_of_hits + hit)::DECIMAL(19, 0) AS number_of_hits,
    'Y' AS edited, TIMESTAMP '2024-07-01' AS date_last_modified,
    'AutoDiscontinue' AS last_maintained_by
)
FROM inv_period_usage u
JOIN ${target_additions} USING (inv_period_usage_uid)
