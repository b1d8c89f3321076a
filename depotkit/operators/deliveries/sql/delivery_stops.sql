SELECT DISTINCT delivery_uid, delivery_no, stop_uid, delivery_order, ship2_name, ship2_add1,
       ship2_add2, ship2_city, ship2_state, ship2_zip AS ship2_postal_code,
       ship_to_phone AS ship2_phone
FROM ${delivery_lines}
JOIN oe_hdr USING (order_no)
SEMI JOIN ${contact_names} USING (contact_id)
