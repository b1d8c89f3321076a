-- One row per item and supplier, and whether its announced values are due.
SELECT *, (effective_date <= TIMESTAMP '2024-07-01'
           AND coalesce(future_cost, future_list_price) IS NOT NULL) IS TRUE AS is_due
FROM (SELECT inv_mast_uid, item_id, item_desc, product_group_id,
             generate_subscripts(suppliers, 1) AS supplier_position, unnest(suppliers, max_depth := 2)
      FROM inv_mast)
