SELECT inv_mast_uid, supplier_id, item_id, address_name AS supplier_name, o.effective_date,
       o.unit_cost AS old_cost, n.unit_cost AS new_cost,
       o.list_price AS old_list_price, n.list_price AS new_list_price,
       100 * (new_cost - old_cost) / nullif(old_cost, 0) AS cost_change_pct,
       coalesce(stock, 0) AS on_hand,
       if(o.supplier_position = 1, on_hand::DOUBLE * (new_cost - old_cost), NULL) AS stock_value_change
FROM ${supplier_offers} o
JOIN ${future_cost_update} n USING (inv_mast_uid, supplier_id)
LEFT JOIN address ON address_id = supplier_id
LEFT JOIN (SELECT inv_mast_uid, sum(qty_on_hand) AS stock FROM inv_loc WHERE location_id < 90 GROUP BY 1)
    USING (inv_mast_uid)
WHERE old_cost IS DISTINCT FROM new_cost OR old_list_price IS DISTINCT FROM new_list_price
