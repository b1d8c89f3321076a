WITH shipped AS (
    SELECT transfer_no, transfer_line_no, sum(sku_qty_shipped) AS sent
    FROM ${shipment_lines} GROUP BY 1, 2
), progress AS (
    SELECT transfer_no, sum(qty_to_transfer) AS asked, sum(sent) AS left_source,
           count(r.transfer_line_no) FILTER (coalesce(qty_to_transfer, 0) > coalesce(sent, 0)) AS short
    FROM ${requested_lines} r
    FULL JOIN shipped USING (transfer_no, transfer_line_no)
    GROUP BY 1
)
SELECT transfer_no, from_location_id, to_location_id, transfer_date, printed_date,
       coalesce(asked, 0) AS qty_requested, coalesce(left_source, 0) AS qty_shipped,
       coalesce(short, 0) AS lines_to_pick,
       coalesce(len([1 FOR s IN shipments IF s.shipment_recpt_date IS NULL]), 0) AS unreceived_shipments,
       CASE WHEN printed_date IS NULL THEN 'NOT_PRINTED' WHEN lines_to_pick > 0 THEN 'TO_PICK'
            WHEN unreceived_shipments > 0 THEN 'IN_TRANSIT' ELSE 'RECEIVED' END AS status
FROM transfer_hdr
LEFT JOIN progress USING (transfer_no)
WHERE upper(trim(delete_flag)) = 'N' AND upper(trim(complete_flag)) = 'N'
