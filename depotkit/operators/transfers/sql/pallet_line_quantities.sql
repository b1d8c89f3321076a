SELECT transfer_shipment_no, ts_line_no, pallet_hdr_uid, min(pallet_status) AS pallet_status,
       sum(sku_qty)::DECIMAL(19, 9) AS pallet_qty
FROM ${pallet_lines}
GROUP BY 1, 2, 3
