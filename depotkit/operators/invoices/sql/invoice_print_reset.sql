SELECT invoice_no, printed_by, printed_date AS old_printed_date,
       if(was_reset, NULL, printed_date) AS printed_date, was_reset
FROM (
    SELECT *, (printed_by = 'ar_batch'
               AND printed_date BETWEEN '2024-06-28 16:00:00' AND '2024-06-28 16:30:00') IS TRUE
                  AS was_reset
    FROM invoice_hdr LEFT JOIN ${invoice_first_printer} USING (invoice_no)
)
