WITH alone AS (
    SELECT * FROM ${printed_invoices}
    QUALIFY count(*) OVER (PARTITION BY printed_by ORDER BY printed_date
                           RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING) = 1
), paid AS (SELECT invoice_no, sum(applied_amount) AS applied FROM ${receipt_applications} GROUP BY 1)
SELECT invoice_no, printed_by, customer_id, printed_date,
       DATE '2024-07-01' - printed_date::DATE AS days_since_print, total_amount,
       coalesce(applied, 0) AS paid_amount, total_amount - paid_amount AS open_amount
FROM alone LEFT JOIN paid USING (invoice_no)
WHERE open_amount > 0
