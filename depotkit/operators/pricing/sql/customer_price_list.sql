SELECT customer_id, inv_mast_uid, supplier_id, item_id, item_desc, product_group_id, list_price,
       rule_id, rule_scope,
       (CASE price_method WHEN 'fixed' THEN rule_value WHEN 'list' THEN rule_value * list_price
             WHEN 'cost' THEN rule_value * unit_cost ELSE list_price END)::DECIMAL(19, 9) AS price
FROM ${requested_offers}
