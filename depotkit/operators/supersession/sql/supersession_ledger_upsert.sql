WITH updated AS ${ledger_updates}
SELECT *, 'update' AS change_type FROM updated
UNION ALL
SELECT *, 'insert' FROM ${ledger_inserts}
UNION ALL
SELECT *, 'none'
FROM ${stored_ledger} ANTI JOIN updated USING (inv_period_usage_uid, sub_inv_mast_uid)
