-- The distinct scans whose item, place, quantity and time are all known.
SELECT DISTINCT * FROM document_line_bin
WHERE COLUMNS(['inv_mast_uid', 'location_id', 'bin_id', 'quantity', 'date_created']) IS NOT NULL
