WITH retiring AS (FROM ${discontinue_single_location} UNION FROM ${discontinue_all_locations}),
enabling AS (FROM ${sellable_single_location} UNION FROM ${sellable_all_locations}),
settings AS (
    SELECT *, true AS retired FROM retiring
    UNION ALL
    SELECT inv_mast_uid, location_id, upper(trim(discontinued)), upper(trim(stockable)),
           upper(trim(drp_item_flag)), replenishment_method, inv_min, inv_max, purchase_class,
           putaway_rank, false
    FROM inv_loc ANTI JOIN retiring USING (inv_mast_uid, location_id)
)
SELECT inv_mast_uid, location_id, s.discontinued, s.stockable,
       coalesce(e.sellable, upper(trim(l.sellable))) AS sellable, s.drp_item_flag,
       s.replenishment_method, s.inv_min, s.inv_max, s.purchase_class, s.putaway_rank, s.retired,
       e.sellable IS NOT NULL AS enabled
FROM settings s
JOIN inv_loc l USING (inv_mast_uid, location_id)
LEFT JOIN enabling e USING (inv_mast_uid, location_id)
