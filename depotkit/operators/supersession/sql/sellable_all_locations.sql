SELECT inv_mast_uid, location_id, 'Y' AS sellable
FROM inv_loc
WHERE upper(trim(inv_loc.sellable)) IS DISTINCT FROM 'Y'
  AND inv_mast_uid IN (
      SELECT new_inv_mast_uid FROM ${supersession_candidates}
      WHERE link_mode = 'A' AND old_inv_mast_uid IN ${network_stockouts})
