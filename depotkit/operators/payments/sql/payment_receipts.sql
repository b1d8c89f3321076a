WITH paid AS (
    SELECT invoice_no, payment_no, coalesce(sum(applied_amount), 0) AS applied_amount,
           count(*) OVER (PARTITION BY payment_no) AS invoices_on_receipt,
           count(*) OVER (PARTITION BY invoice_no) AS receipts_for_invoice
    FROM ${receipt_applications} WHERE invoice_no IS NOT NULL GROUP BY 1, 2
)
SELECT DISTINCT ON (invoice_no)
       invoice_no, payment_no AS receipt_no, payment_date AS received_at, address_id AS customer_id,
       address_name AS customer_name, pay_method, amount AS receipt_amount, applied_amount,
       invoices_on_receipt, receipts_for_invoice
FROM paid JOIN payments USING (payment_no) LEFT JOIN address USING (address_id)
ORDER BY payment_date DESC NULLS LAST, payment_no DESC
