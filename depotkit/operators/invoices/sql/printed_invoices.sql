-- The printed invoices whose first printer is known.
SELECT invoice_no, printed_by, customer_id, printed_date, total_amount
FROM invoice_hdr JOIN ${invoice_first_printer} USING (invoice_no)
WHERE printed_date IS NOT NULL AND printed_by IS NOT NULL
