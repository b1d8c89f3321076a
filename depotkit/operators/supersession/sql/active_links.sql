-- The links that copy demand to an item that exists.
SELECT inv_mast_uid AS src, sub_inv_mast_uid AS dst
FROM ${substitute_links}
WHERE link_mode IN ('A', 'C', 'S') AND sub_inv_mast_uid IN (SELECT inv_mast_uid FROM inv_mast)
