SELECT transfer_shipment_no, ts_line_no,
       string_agg(DISTINCT serial_number, ', ' ORDER BY serial_number) AS serial_list
FROM ${pallet_lines}
WHERE serial_number IS NOT NULL
GROUP BY 1, 2
