-- One row per line of an order or quote.
SELECT order_no, customer_id, order_date, po_no, job_name,
       ('Y' IN (upper(trim(is_quote)), upper(trim(cancel_flag)))) IS NOT TRUE AS is_live,
       unnest(order_lines, max_depth := 2)
FROM oe_hdr
