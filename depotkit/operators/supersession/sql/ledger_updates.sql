SELECT s.*, e.date_created, e.created_by, e.date_last_modified, e.last_maintained_by
FROM ${settled_amounts} s
JOIN ${stored_ledger} e USING (inv_period_usage_uid, sub_inv_mast_uid)
EXCEPT
SELECT * FROM ${stored_ledger}
