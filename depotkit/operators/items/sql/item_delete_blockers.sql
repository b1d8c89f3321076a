WITH retired AS (
    SELECT inv_mast_uid, count(*) FILTER (qty_on_hand <> 0) AS locations_with_stock
    FROM inv_loc GROUP BY 1 HAVING count(*) FILTER (upper(trim(discontinued)) = 'Y') = count(*)
), documents AS (
    SELECT inv_mast_uid, order_no, if(was_cancelled, 'expired', 'quote') AS kind
    FROM ${order_lines} JOIN ${cancel_expired_quotes} USING (order_no)
    WHERE was_cancelled OR cancel_flag IS DISTINCT FROM 'Y'
    UNION
    SELECT inv_mast_uid, order_no, 'order' FROM ${customer_open_orders}
    UNION
    SELECT requested_uid, transfer_no, 'transfer'
    FROM ${requested_lines} JOIN ${open_transfer_status} USING (transfer_no)
)
SELECT inv_mast_uid, count(*) FILTER (kind = 'expired') AS expired_quotes,
       count(*) FILTER (kind = 'quote') AS live_quotes, count(*) FILTER (kind = 'order') AS open_orders,
       count(*) FILTER (kind = 'transfer') AS open_transfers, locations_with_stock,
       live_quotes + open_orders + open_transfers + locations_with_stock = 0 AS can_delete
FROM retired LEFT JOIN documents USING (inv_mast_uid)
GROUP BY inv_mast_uid, locations_with_stock
