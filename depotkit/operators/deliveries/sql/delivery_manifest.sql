SELECT record_type, record_sequence::BIGINT AS record_sequence, delivery_uid, delivery_no, stop_uid,
       delivery_order, pick_ticket_no, location_id, order_no, inv_mast_uid, ship_quantity,
       line_number, oe_line_no, item_id, item_desc, weight, serial_list, COLUMNS('^ship2_'), po_no,
       job_name, driver_id, driver_name, route_name, vehicle_id
FROM (
    SELECT 'L' AS record_type, 30 AS record_sequence, * FROM ${delivery_lines}
    UNION ALL BY NAME
    SELECT 'S' AS record_type, 10 AS record_sequence, * FROM ${delivery_stops}
    UNION ALL BY NAME
    SELECT 'P' AS record_type, 10 AS record_sequence,
           * RENAME (line_count AS line_number, total_weight AS weight)
    FROM ${delivery_pick_tickets}
    UNION ALL BY NAME
    SELECT 'W' AS record_type, 0 AS record_sequence, * FROM ${delivery_warehouses}
)
