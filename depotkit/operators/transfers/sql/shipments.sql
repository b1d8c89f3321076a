-- One row per shipment, with the state of its transfer.
SELECT transfer_no, from_location_id, to_location_id, transfer_date, printed_date,
       upper(trim(delete_flag)) = 'N' AS is_kept,
       upper(trim(delete_flag)) = 'N' AND upper(trim(complete_flag)) = 'N' AS is_open,
       from_location_id IS NOT NULL AND to_location_id IS NOT NULL AS has_lane,
       unnest(shipments, max_depth := 2)
FROM transfer_hdr
