SELECT order_no, line_no AS oe_line_no,
       string_agg(DISTINCT serial_number, ', ' ORDER BY serial_number) AS serial_list
FROM (SELECT order_no, unnest(serials, max_depth := 2) FROM oe_hdr)
WHERE document_type = 'OR' AND line_no IS NOT NULL AND serial_number IS NOT NULL
GROUP BY 1, 2
