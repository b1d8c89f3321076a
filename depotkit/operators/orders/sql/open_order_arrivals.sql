WITH awaited AS (
    SELECT transfer_no, transfer_line_no, planned_recpt_date
    FROM ${shipment_lines} WHERE is_open AND shipment_recpt_date IS NULL
)
SELECT order_no, line_no, customer_id, inv_mast_uid, qty_open,
       count(DISTINCT transfer_no) AS transfer_count,
       coalesce(arg_min(status, list_position(['NOT_PRINTED', 'TO_PICK', 'IN_TRANSIT', 'RECEIVED'], status)),
                'CLOSED') AS transfer_status,
       max(planned_recpt_date) AS expected_arrival,
       (expected_arrival < TIMESTAMP '2024-07-01') IS TRUE AS is_overdue
FROM ${customer_open_orders}
JOIN ${transfer_order_links} ON linked_order = order_no AND linked_order_line = line_no
LEFT JOIN ${open_transfer_status} USING (transfer_no)
LEFT JOIN awaited USING (transfer_no, transfer_line_no)
GROUP BY 1, 2, 3, 4, 5
