-- One row per shipment line.
SELECT * EXCLUDE (shipment_lines), unnest(shipment_lines, max_depth := 2) FROM ${shipments}
