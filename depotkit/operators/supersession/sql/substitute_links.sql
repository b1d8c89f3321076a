-- One row per link from an old item to a substitute.
SELECT inv_mast_uid, item_id, link.sub_inv_mast_uid, upper(trim(link.auto_discontinue)) AS link_mode
FROM (SELECT inv_mast_uid, item_id, unnest(substitutes) AS link FROM inv_mast)
