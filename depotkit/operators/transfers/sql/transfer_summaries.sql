WITH lines AS ${transfer_lines},
pallets AS (
    SELECT transfer_no, array_to_string(list_sort(list(DISTINCT pallet_hdr_uid)), ',') AS pallet_list
    FROM lines WHERE pallet_hdr_uid IS NOT NULL GROUP BY 1
)
SELECT transfer_no, planned_recpt_date, linked_order, from_location_id, to_location_id,
       transfer_date, printed_date, max(ship_date) AS ship_date, total_lines, total_qty_to_transfer,
       sum(qty_shipped)::DECIMAL(19, 9) AS qty_shipped, count(*) AS shipped_rows, pallet_list,
       linked_customer_id, linked_customer_name, linked_po_no, linked_job_name
FROM lines
JOIN ${transfer_totals} USING (transfer_no)
LEFT JOIN pallets USING (transfer_no)
GROUP BY ALL
