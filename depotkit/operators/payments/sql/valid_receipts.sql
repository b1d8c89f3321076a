-- The cash receipts that are not void.
SELECT * FROM payments WHERE payment_type = 'R' AND upper(trim(void_flag)) IS DISTINCT FROM 'Y'
