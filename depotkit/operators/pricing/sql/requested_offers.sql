-- Each offer that a customer asked for, with the rule that wins for it.
WITH wanted AS (
    SELECT DISTINCT q.customer_id, o.*
    FROM (SELECT address_id AS customer_id, unnest(price_requests, max_depth := 2)
          FROM address WHERE address_type = 'C') q
    JOIN ${supplier_offers} o
        ON (q.supplier_id IS NULL OR q.supplier_id = o.supplier_id)
       AND (q.product_group_id IS NULL OR q.product_group_id = o.product_group_id)
)
SELECT DISTINCT ON (w.customer_id, inv_mast_uid, supplier_id)
       w.*, rule_id, rule_scope, price_method, rule_value
FROM wanted w
LEFT JOIN ${usable_price_rules} r
    ON r.customer_id = w.customer_id
   AND (valid_from > TIMESTAMP '2024-07-01' OR valid_to <= TIMESTAMP '2024-07-01') IS NOT TRUE
   AND (rule_scope = 'default'
        OR scope_key = [inv_mast_uid::VARCHAR, product_group_id, supplier_id::VARCHAR][scope_rank])
ORDER BY scope_rank, valid_from DESC NULLS LAST, rule_id DESC
