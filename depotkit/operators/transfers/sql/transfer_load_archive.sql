WITH RECURSIVE placed AS (
    SELECT DISTINCT transfer_shipment_no, from_location_id, to_location_id, pallet_hdr_uid
    FROM ${pallet_lines} WHERE is_kept
),
links AS (
    SELECT DISTINCT a.transfer_shipment_no AS here, b.transfer_shipment_no AS there
    FROM placed a JOIN placed b USING (from_location_id, to_location_id, pallet_hdr_uid)
),
reached(transfer_shipment_no, here) AS (
    SELECT transfer_shipment_no, transfer_shipment_no FROM ${shipments} WHERE is_kept AND has_lane
    UNION
    SELECT transfer_shipment_no, there FROM reached JOIN links USING (here)
),
members AS (
    FROM (SELECT transfer_shipment_no, min(here) AS load_no FROM reached GROUP BY 1)
    JOIN ${shipments} USING (transfer_shipment_no)
),
pallets AS (
    SELECT load_no, count(DISTINCT pallet_hdr_uid) AS carried
    FROM members JOIN placed USING (transfer_shipment_no) GROUP BY 1
),
weights AS (
    SELECT load_no, sum(sku_qty_shipped * weight) AS shipped
    FROM members
    JOIN ${shipment_lines} USING (transfer_no, transfer_shipment_no)
    JOIN ${requested_lines} USING (transfer_no, transfer_line_no)
    JOIN inv_mast item ON item.inv_mast_uid = requested_uid
    GROUP BY 1
)
SELECT transfer_no, transfer_shipment_no, from_location_id, to_location_id, load_no,
       count(DISTINCT transfer_no) OVER (PARTITION BY load_no) AS transfer_count,
       coalesce(carried, 0) AS pallet_count,
       max(ship_date) OVER (PARTITION BY load_no) AS last_ship_date,
       round(coalesce(shipped, 0), 9)::DECIMAL(38, 9) AS load_weight
FROM members LEFT JOIN pallets USING (load_no) LEFT JOIN weights USING (load_no)
