-- Every customer with its matching keys and its rank from oldest to newest.
SELECT address_id AS customer_id, address_name AS customer_name, date_created, reviews,
       row_number() OVER (ORDER BY date_created NULLS FIRST, address_id) AS age_rank,
       regexp_replace(central_phone_number, '[^0-9]', '', 'g') AS digits,
       if(length(digits) >= 7 AND replace(digits, digits[1], '') <> '', digits, NULL) AS phone_key,
       nullif(trim(phys_postal_code, ' '), '') AS postal_key,
       nullif(regexp_replace(lower(address_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name_key
FROM address
WHERE address_type = 'C'
