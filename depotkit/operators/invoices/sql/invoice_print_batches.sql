WITH printed AS ${printed_invoices},
starts AS (
    SELECT printed_by, printed_date FROM printed
    QUALIFY (printed_date - lag(printed_date) OVER (PARTITION BY printed_by ORDER BY printed_date)
             <= INTERVAL 5 MINUTE) IS NOT TRUE
)
SELECT p.printed_by, s.printed_date AS first_printed, max(p.printed_date) AS last_printed,
       count(*) AS invoice_count, min(invoice_no) AS lowest_invoice_no,
       max(invoice_no) AS highest_invoice_no
FROM printed p
ASOF JOIN starts s ON s.printed_by = p.printed_by AND p.printed_date >= s.printed_date
GROUP BY 1, 2
