SELECT *, TIMESTAMP '2024-07-01' AS date_created, 'AutoDiscontinue' AS created_by,
       TIMESTAMP '2024-07-01' AS date_last_modified, 'AutoDiscontinue' AS last_maintained_by
FROM ${settled_amounts}
ANTI JOIN ${stored_ledger} USING (inv_period_usage_uid, sub_inv_mast_uid)
