WITH sent AS (SELECT * FROM ${shipments} WHERE is_kept AND has_lane)
SELECT transfer_shipment_no, transfer_no, from_location_id, to_location_id, ship_date,
       planned_recpt_date, DATE '2024-07-01' - planned_recpt_date::DATE AS days_overdue,
       coalesce(list_sum([line.sku_qty_shipped FOR line IN shipment_lines]), 0) AS qty_shipped,
       (SELECT count(later.shipment_recpt_date) FROM sent later
        WHERE later.from_location_id = s.from_location_id AND later.to_location_id = s.to_location_id
          AND later.ship_date > s.ship_date) AS overtaken_by
FROM sent s
WHERE is_open AND shipment_recpt_date IS NULL AND planned_recpt_date < TIMESTAMP '2024-07-01'
