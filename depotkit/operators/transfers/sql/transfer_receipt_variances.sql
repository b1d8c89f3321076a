WITH received AS (
    SELECT *, sku_qty_shipped - sku_qty_received AS lost FROM ${shipment_lines}
    WHERE is_kept AND has_lane AND shipment_recpt_date IS NOT NULL AND inv_mast_uid IS NOT NULL
      AND lost IS NOT NULL
)
SELECT from_location_id, to_location_id, inv_mast_uid, count(*) AS line_count,
       count(*) FILTER (lost <> 0) AS variance_lines, sum(greatest(lost, 0)) AS qty_short,
       sum(greatest(-lost, 0)) AS qty_over, sum(lost)::DOUBLE * min(suppliers[1].unit_cost) AS net_loss
FROM received
LEFT JOIN inv_mast USING (inv_mast_uid)
GROUP BY 1, 2, 3
HAVING variance_lines > 0
