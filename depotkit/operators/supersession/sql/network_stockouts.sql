SELECT inv_mast_uid
FROM inv_loc
WHERE location_id < 90 AND inv_mast_uid IN (SELECT old_inv_mast_uid FROM ${supersession_candidates})
GROUP BY inv_mast_uid
HAVING abs(sum(qty_on_hand)) + abs(sum(qty_backordered)) + abs(sum(qty_allocated))
       + abs(sum(qty_in_process)) + abs(sum(qty_in_transit)) = 0
