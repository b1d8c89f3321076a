SELECT address_id AS customer_id, address_name AS customer_name, date_created,
       central_phone_number AS phone, phys_postal_code AS postal_code
FROM address
WHERE address_type = 'C' AND date_trunc('month', date_created) = DATE '2024-06-01'
