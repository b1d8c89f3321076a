WITH listed AS (SELECT * EXCLUDE (delivery_order) FROM ${listed_tickets}),
ticket_gaps AS (
    SELECT pick_ticket_no, line_number, 'no_item' AS reason
    FROM ${ticket_lines} ANTI JOIN inv_mast USING (inv_mast_uid)
    UNION ALL
    SELECT DISTINCT pick_ticket_no, NULL, 'no_ticket'
    FROM listed ANTI JOIN oe_pick_ticket USING (pick_ticket_no)
    UNION ALL
    SELECT pick_ticket_no, NULL, 'no_lines' FROM oe_pick_ticket WHERE coalesce(len(ticket_lines), 0) = 0
    UNION ALL
    SELECT pick_ticket_no, NULL, 'no_address'
    FROM oe_pick_ticket ANTI JOIN address ON address_id = location_id
    UNION ALL
    SELECT pick_ticket_no, NULL, 'no_order' FROM oe_pick_ticket ANTI JOIN oe_hdr USING (order_no)
    UNION ALL
    SELECT pick_ticket_no, NULL, 'no_contact'
    FROM oe_pick_ticket JOIN oe_hdr USING (order_no) ANTI JOIN ${contact_names} USING (contact_id)
)
SELECT * FROM listed JOIN ticket_gaps USING (pick_ticket_no)
UNION ALL
SELECT delivery_uid, delivery_no, stop_uid, NULL, NULL, 'empty_stop'
FROM ${trip_stops} WHERE coalesce(len(pick_ticket_nos), 0) = 0
UNION ALL
SELECT delivery_uid, delivery_no, NULL, NULL, NULL, 'no_stops'
FROM delivery WHERE coalesce(len(stops), 0) = 0
UNION ALL
SELECT delivery_uid, delivery_no, NULL, NULL, NULL, 'no_driver'
FROM delivery ANTI JOIN ${contact_names} ON contact_id = driver_id
