SELECT *
FROM ${retirable_rows}
SEMI JOIN ${network_stockouts} USING (inv_mast_uid)
WHERE inv_mast_uid IN (SELECT old_inv_mast_uid FROM ${supersession_candidates} WHERE link_mode = 'A')
