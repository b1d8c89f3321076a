SELECT DISTINCT delivery_uid, delivery_no, stop_uid, delivery_order, pick_ticket_no, order_no,
       (sum(l.ship_quantity) OVER ticket)::DECIMAL(19, 9) AS ship_quantity,
       count(*) OVER ticket AS line_count,
       coalesce(sum(l.ship_quantity * l.weight) OVER ticket, 0)::DECIMAL(19, 9) AS total_weight,
       l.po_no, l.job_name, full_name AS ship2_contact
FROM ${delivery_lines} l
JOIN oe_hdr USING (order_no)
JOIN ${contact_names} USING (contact_id)
WINDOW ticket AS (PARTITION BY delivery_uid, pick_ticket_no)
