SELECT payment_no AS receipt_no, address_id AS customer_id, address_name AS customer_name,
       nullif(trim(email, ' '), '') AS recipient, payment_date AS received_at, pay_method,
       amount AS receipt_amount,
       coalesce(list_sort(list_distinct([a.invoice_no FOR a IN applications])), []) AS invoice_nos,
       coalesce(list_sum([a.applied_amount FOR a IN applications]), 0) AS applied_total,
       amount - applied_total AS on_account
FROM ${valid_receipts} LEFT JOIN address USING (address_id)
