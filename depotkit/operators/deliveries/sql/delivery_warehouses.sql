SELECT DISTINCT delivery_uid, d.delivery_no, location_id, address_name AS ship2_name,
       phys_address1 AS ship2_add1, phys_address2 AS ship2_add2, phys_city AS ship2_city,
       phys_state AS ship2_state, phys_postal_code AS ship2_postal_code,
       central_phone_number AS ship2_phone, driver_id, full_name AS driver_name,
       coalesce(d.route_name, '') AS route_name, coalesce(d.vehicle_id, '') AS vehicle_id
FROM ${delivery_lines}
JOIN delivery d USING (delivery_uid)
JOIN address ON address_id = location_id
JOIN ${contact_names} ON contact_id = driver_id
