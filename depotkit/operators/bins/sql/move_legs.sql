-- The distinct legs of bin-to-bin moves.
SELECT DISTINCT * FROM document_line_bin
WHERE document_type = 'MV' AND quantity <> 0
  AND inv_mast_uid IS NOT NULL AND document_no IS NOT NULL AND line_no IS NOT NULL
