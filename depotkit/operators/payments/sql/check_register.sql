SELECT payment_no, bank_account, check_no, payment_date::DATE AS check_date,
       coalesce(address_name, '') AS payee, round(amount, 2)::DECIMAL(19, 2) AS amount,
       upper(trim(void_flag)) IS NOT DISTINCT FROM 'Y' AS is_void
FROM payments LEFT JOIN address USING (address_id)
WHERE payment_type = 'C' AND payment_date >= TIMESTAMP '2024-01-01'
