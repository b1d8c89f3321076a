-- The rows that could be retired, with the settings that they would get.
SELECT inv_mast_uid, location_id, 'Y' AS discontinued, 'N' AS stockable, 'N' AS drp_item_flag,
       'Min/Max' AS replenishment_method, 0::DECIMAL(19, 9) AS inv_min, 0::DECIMAL(19, 9) AS inv_max,
       NULL::VARCHAR AS purchase_class, NULL::VARCHAR AS putaway_rank
FROM inv_loc
WHERE upper(trim(inv_loc.discontinued)) = 'N'
