-- One row per application of a valid receipt to an invoice.
SELECT * EXCLUDE (applications), unnest(applications, max_depth := 2) FROM ${valid_receipts}
