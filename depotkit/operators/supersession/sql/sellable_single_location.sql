SELECT inv_mast_uid, location_id, 'Y' AS sellable
FROM inv_loc
WHERE upper(trim(inv_loc.sellable)) = 'N'
INTERSECT
SELECT new_inv_mast_uid, location_id, 'Y'
FROM ${supersession_candidates}
WHERE link_mode = 'S'
  AND (old_inv_mast_uid, location_id) IN (
      SELECT inv_mast_uid, location_id FROM inv_loc WHERE qty_on_hand = 0)
