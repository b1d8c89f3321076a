WITH RECURSIVE pairs AS ${duplicate_customers},
ranked AS ${customer_accounts},
links AS (
    SELECT customer_id AS src, earlier_id AS dst FROM pairs
    UNION ALL
    SELECT earlier_id, customer_id FROM pairs
), reach AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
)
SELECT own.customer_id, own.customer_name, own.date_created,
       arg_min(other.customer_id, other.age_rank) AS group_id, count(*) AS group_size,
       count(links.dst) AS direct_matches
FROM reach
LEFT JOIN links USING (src, dst)
JOIN ranked own ON own.customer_id = reach.src
JOIN ranked other ON other.customer_id = reach.dst
GROUP BY 1, 2, 3
