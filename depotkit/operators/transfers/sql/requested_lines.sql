-- One row per line that a transfer asks for.
SELECT transfer_no, line.line_no AS transfer_line_no, line.inv_mast_uid AS requested_uid,
       line.qty_to_transfer
FROM (SELECT transfer_no, unnest(requested_lines) AS line FROM transfer_hdr)
