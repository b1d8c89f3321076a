SELECT r.transfer_no, r.transfer_line_no, o.order_no AS linked_order,
       coalesce(link.line_number, 0) AS linked_order_line,
       coalesce(link.quantity_on_po, 0) AS linked_qty, o.customer_id AS linked_customer_id,
       a.address_name AS linked_customer_name, o.po_no AS linked_po_no, o.job_name AS linked_job_name
FROM (SELECT order_no, customer_id, po_no, job_name, unnest(po_links) AS link FROM oe_hdr) o
JOIN ${requested_lines} r ON r.transfer_no = link.po_no AND r.transfer_line_no = link.po_line_number
LEFT JOIN address a ON a.address_id = o.customer_id AND a.address_type = 'C'
WHERE link.connection_type = 'T' AND upper(trim(link.cancel_flag)) = 'N'
  AND upper(trim(link.delete_flag)) = 'N' AND upper(trim(link.completed)) = 'N'
