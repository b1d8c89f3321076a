SELECT transfer_no, from_location_id, to_location_id, transfer_date, printed_date,
       transfer_shipment_no, ship_date, planned_recpt_date, shipment_recpt_date, s.inv_mast_uid,
       item_id, item_desc, stocked.product_group_id[1:1] AS product_family, stocked.product_group_id,
       weight, transfer_line_no, ts_line_no, qty_to_transfer, sku_qty_shipped AS qty_shipped,
       sku_qty_received AS qty_received, pallet_hdr_uid, pallet_status, pallet_qty, serial_list,
       coalesce(COLUMNS('^linked_(order|qty)'), 0), COLUMNS('^linked_(customer|po|job)')
FROM ${shipment_lines} s
JOIN ${requested_lines} USING (transfer_no, transfer_line_no)
JOIN inv_mast item ON item.inv_mast_uid = requested_uid
JOIN inv_loc stocked ON stocked.inv_mast_uid = requested_uid AND stocked.location_id = to_location_id
LEFT JOIN ${pallet_line_quantities} USING (transfer_shipment_no, ts_line_no)
LEFT JOIN ${shipment_line_serials} USING (transfer_shipment_no, ts_line_no)
LEFT JOIN ${transfer_order_links} USING (transfer_no, transfer_line_no)
WHERE is_open AND has_lane AND shipment_recpt_date IS NULL
