-- The ledger as a flat table.
SELECT inv_period_usage_uid, unnest(ledger, max_depth := 2) FROM inv_period_usage
