-- Every contact with its full name.
SELECT contact_id, first_name || ' ' || last_name AS full_name
FROM (SELECT unnest(contacts, max_depth := 2) FROM address)
