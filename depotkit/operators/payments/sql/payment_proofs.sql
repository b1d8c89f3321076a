WITH lines AS (
    SELECT payment_no, 'invoice' AS line_type, invoice_no,
           coalesce(sum(applied_amount), 0) AS line_amount
    FROM ${receipt_applications} GROUP BY payment_no, invoice_no
    UNION ALL
    SELECT payment_no, 'on_account', NULL,
           amount - coalesce(list_sum([entry.applied_amount FOR entry IN applications]), 0)
    FROM ${valid_receipts}
)
SELECT payment_no AS receipt_no, line_type, invoice_no, address_id AS customer_id,
       address_name AS customer_name, payment_date AS received_at, pay_method,
       amount AS receipt_amount, line_amount, total_amount AS invoice_total,
       total_amount - sum(line_amount) OVER (
           PARTITION BY invoice_no ORDER BY payment_date NULLS FIRST, payment_no
       ) AS balance_after
FROM lines
JOIN payments USING (payment_no)
LEFT JOIN address USING (address_id)
LEFT JOIN invoice_hdr USING (invoice_no)
