WITH on_road AS (
    SELECT inv_mast_uid, to_location_id AS location_id, sum(sku_qty_shipped) AS sent
    FROM ${shipment_lines}
    WHERE is_open AND shipment_recpt_date IS NULL AND inv_mast_uid IS NOT NULL
      AND to_location_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT inv_mast_uid, location_id, coalesce(qty_in_transit, 0)::DECIMAL(38, 9) AS qty_recorded,
       coalesce(sent, 0) AS qty_on_shipments, qty_recorded - qty_on_shipments AS difference,
       inv_loc.location_id IS NOT NULL AS has_inv_loc
FROM inv_loc
FULL JOIN on_road USING (inv_mast_uid, location_id)
WHERE difference <> 0
