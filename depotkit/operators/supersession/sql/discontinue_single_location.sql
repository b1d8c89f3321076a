SELECT r.*
FROM ${retirable_rows} r
JOIN inv_loc USING (inv_mast_uid, location_id)
WHERE COLUMNS('^qty_') = 0
  AND (inv_mast_uid, location_id) IN (
      SELECT old_inv_mast_uid, location_id FROM ${supersession_candidates} WHERE link_mode = 'S')
