WITH records AS (
    SELECT 'TL' AS record_type, 3 AS record_group, * RENAME (shipment_recpt_date AS received_date),
           row_number() OVER (ORDER BY transfer_no, transfer_line_no, transfer_shipment_no, ts_line_no,
                              pallet_hdr_uid NULLS FIRST, linked_order, linked_order_line, linked_qty)
               AS place
    FROM ${transfer_lines}
    UNION ALL BY NAME
    SELECT 'P' AS record_type, 2 AS record_group,
           * RENAME (transfer_list AS notes, family_mix AS pallet_status), pallet_hdr_uid AS place
    FROM ${transfer_pallets}
    UNION ALL BY NAME
    SELECT 'T' AS record_type, 1 AS record_group,
           * RENAME (total_lines AS transfer_line_no, shipped_rows AS ts_line_no,
                     total_qty_to_transfer AS qty_to_transfer, pallet_list AS notes),
           row_number() OVER (ORDER BY transfer_no, planned_recpt_date NULLS FIRST, linked_order)
               AS place
    FROM ${transfer_summaries}
)
SELECT row_number() OVER (PARTITION BY from_location_id, to_location_id
                          ORDER BY record_group DESC, place) AS uid,
       record_type, record_group::BIGINT AS record_group, transfer_no, from_location_id,
       to_location_id, transfer_date, printed_date, transfer_shipment_no, ship_date,
       planned_recpt_date, received_date, inv_mast_uid, item_id, item_desc, product_family,
       product_group_id, transfer_line_no, ts_line_no, COLUMNS('^qty_'), COLUMNS('^pallet_'),
       serial_list, notes, weight, COLUMNS('^linked_')
FROM records
