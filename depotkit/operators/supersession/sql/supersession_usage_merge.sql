WITH updated AS ${usage_updates}
SELECT *, 'update' AS change_type FROM updated
UNION ALL
SELECT *, 'insert' FROM ${usage_inserts}
UNION ALL
SELECT * EXCLUDE (ledger) REPLACE (upper(trim(edited)) AS edited), 'none'
FROM inv_period_usage ANTI JOIN updated USING (inv_period_usage_uid)
