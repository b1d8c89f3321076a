-- One row per accessory set up for an item.
SELECT parent_uid, accessory_uid, quantity, upper(trim(mandatory)) IS NOT DISTINCT FROM 'Y' AS required
FROM (SELECT inv_mast_uid AS parent_uid, unnest(accessories, max_depth := 2) FROM inv_mast)
