WITH checked AS (
    SELECT t.pick_ticket_no, t.line_number, t.order_no, t.location_id, t.inv_mast_uid,
           t.ship_quantity, p.qty_picked AS picked_quantity, count(s.document_no) AS scan_count,
           CASE WHEN scan_count = 0 THEN 'not_scanned'
                WHEN bool_or(s.inv_mast_uid <> t.inv_mast_uid) THEN 'wrong_item'
                WHEN p.qty_picked <> t.ship_quantity THEN 'quantity' END AS reason
    FROM ${ticket_lines} t
    LEFT JOIN ${latest_bin_pick} p USING (pick_ticket_no, line_number)
    LEFT JOIN (SELECT DISTINCT * FROM document_line_bin WHERE document_type = 'PT') s
        ON s.document_no = t.pick_ticket_no AND s.line_no = t.line_number
    WHERE t.ship_quantity <> 0
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT * FROM checked WHERE reason IS NOT NULL
