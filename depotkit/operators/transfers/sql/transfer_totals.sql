SELECT transfer_no, count(transfer_line_no) AS total_lines,
       sum(qty_to_transfer)::DECIMAL(19, 9) AS total_qty_to_transfer
FROM transfer_hdr
LEFT JOIN ${requested_lines} USING (transfer_no)
GROUP BY 1
