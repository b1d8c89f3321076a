SELECT DISTINCT ON (order_no, line_no)
       order_no, line_no, l.customer_id, l.inv_mast_uid, supplier_id, rule_id, rule_scope,
       (CASE price_method WHEN 'fixed' THEN rule_value WHEN 'list' THEN rule_value * list_price
             WHEN 'cost' THEN rule_value * unit_cost ELSE list_price END)::DECIMAL(19, 9) AS price,
       qty_ordered, (price * qty_ordered)::DECIMAL(19, 2) AS extended_price
FROM ${order_lines} l
LEFT JOIN (SELECT inv_mast_uid, product_group_id, unnest(suppliers[1]) FROM inv_mast) i
    USING (inv_mast_uid)
LEFT JOIN ${usable_price_rules} r
    ON r.customer_id = l.customer_id AND i.inv_mast_uid IS NOT NULL
   AND (valid_from IS NULL OR valid_from <= order_date) AND (valid_to IS NULL OR order_date < valid_to)
   AND (rule_scope = 'default'
        OR scope_key = [i.inv_mast_uid::VARCHAR, product_group_id, supplier_id::VARCHAR][scope_rank])
ORDER BY scope_rank, valid_from DESC NULLS LAST, rule_id DESC
