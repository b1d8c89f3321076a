SELECT order_no, line_no, customer_id, address_name AS customer_name, order_date, po_no, job_name,
       inv_mast_uid, item_id, item_desc, qty_ordered,
       (coalesce(qty_ordered, 0) - coalesce(qty_invoiced, 0) - coalesce(qty_cancelled, 0))
           ::DECIMAL(19, 9) AS qty_open,
       disposition
FROM ${order_lines}
LEFT JOIN inv_mast USING (inv_mast_uid)
LEFT JOIN address ON address_id = customer_id AND address_type = 'C'
WHERE is_live AND qty_open > 0
