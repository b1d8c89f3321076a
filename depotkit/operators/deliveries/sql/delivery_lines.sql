SELECT delivery_uid, delivery_no, stop_uid, delivery_order, pick_ticket_no, location_id, order_no,
       inv_mast_uid,
       if(t.ship_quantity = 0, coalesce(qty_picked, qty_to_pick, 0), t.ship_quantity) AS ship_quantity,
       line_number, oe_line_no, item_id, item_desc, net_weight AS weight, po_no, job_name, serial_list
FROM ${listed_tickets}
JOIN ${ticket_lines} t USING (pick_ticket_no)
JOIN oe_hdr USING (order_no)
JOIN inv_mast USING (inv_mast_uid)
LEFT JOIN ${latest_bin_pick} USING (pick_ticket_no, line_number)
LEFT JOIN ${order_line_serials} USING (order_no, oe_line_no)
