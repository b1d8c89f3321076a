SELECT customer_id, inv_mast_uid, supplier_id, o.rule_id, p.price AS old_price,
       (CASE price_method WHEN 'fixed' THEN rule_value WHEN 'list' THEN rule_value * n.list_price
             WHEN 'cost' THEN rule_value * n.unit_cost ELSE n.list_price END)::DECIMAL(19, 9)
           AS new_price,
       o.unit_cost AS old_cost, n.unit_cost AS new_cost,
       old_price IS DISTINCT FROM new_price AS price_changed,
       (new_price < new_cost) IS TRUE AND (old_price < old_cost) IS NOT TRUE AS newly_below_cost
FROM ${requested_offers} o
JOIN ${customer_price_list} p USING (customer_id, inv_mast_uid, supplier_id)
JOIN ${future_cost_update} n USING (inv_mast_uid, supplier_id)
WHERE price_changed OR newly_below_cost
