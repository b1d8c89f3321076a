WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY transfer_shipment_no, ts_line_no) = 1 AS is_first
    FROM ${transfer_lines}
)
SELECT from_location_id, to_location_id,
       f.address_name AS from_name, f.phys_address1 AS from_address1, f.phys_address2 AS from_address2,
       f.phys_city AS from_city, f.phys_state AS from_state, f.phys_postal_code AS from_postal_code,
       t.address_name AS to_name, t.phys_address1 AS to_address1, t.phys_address2 AS to_address2,
       t.phys_city AS to_city, t.phys_state AS to_state, t.phys_postal_code AS to_postal_code,
       count(DISTINCT transfer_no) AS transfer_count, count(DISTINCT pallet_hdr_uid) AS pallet_count,
       count(*) FILTER (is_first) AS line_count,
       coalesce(sum(qty_shipped * weight) FILTER (is_first), 0)::DECIMAL(38, 9) AS total_weight
FROM lines
LEFT JOIN address f ON f.address_id = from_location_id
LEFT JOIN address t ON t.address_id = to_location_id
GROUP BY ALL
