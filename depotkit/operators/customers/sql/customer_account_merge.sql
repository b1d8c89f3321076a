WITH RECURSIVE ranked AS ${customer_accounts},
confirmed AS (
    SELECT customer_id AS src, other_id AS dst
    FROM (SELECT customer_id, unnest(reviews, max_depth := 2) FROM ranked)
    WHERE is_duplicate AND other_id IN (SELECT customer_id FROM ranked)
), links AS (SELECT src, dst FROM confirmed UNION ALL SELECT dst, src FROM confirmed),
reach AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
)
SELECT src AS customer_id, arg_min(dst, age_rank) AS survivor_id,
       (SELECT count(*) FROM oe_hdr o WHERE o.customer_id = src) AS orders_moved,
       (SELECT count(*) FROM invoice_hdr i WHERE i.customer_id = src) AS invoices_moved,
       (SELECT count(*) FROM payments WHERE address_id = src AND payment_type = 'R') AS receipts_moved
FROM reach JOIN ranked ON ranked.customer_id = dst
GROUP BY src
HAVING survivor_id <> src
