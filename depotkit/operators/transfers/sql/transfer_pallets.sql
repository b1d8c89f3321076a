SELECT from_location_id, to_location_id, pallet_hdr_uid, count(*) AS row_count,
       array_to_string(list_sort(list(DISTINCT transfer_no)), ', ') AS transfer_list, family_mix
FROM ${transfer_lines}
JOIN ${pallet_family_mix} USING (from_location_id, to_location_id, pallet_hdr_uid)
GROUP BY 1, 2, 3, 6
