-- One row per pallet line.
SELECT * EXCLUDE (pallet_lines), unnest(pallet_lines, max_depth := 2) FROM ${shipment_lines}
