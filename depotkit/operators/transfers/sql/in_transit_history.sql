SELECT from_location_id, to_location_id, transit_day, count(*) AS shipment_count,
       count(DISTINCT transfer_no) AS transfer_count, coalesce(sum(quantity), 0) AS qty_shipped,
       min(ship_date) AS oldest_ship_date
FROM (SELECT *, list_sum([line.sku_qty_shipped FOR line IN shipment_lines]) AS quantity
      FROM ${shipments} WHERE is_kept AND has_lane)
JOIN (SELECT unnest(range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS transit_day)
    ON ship_date::DATE <= transit_day
   AND transit_day < coalesce(shipment_recpt_date::DATE, DATE 'infinity')
GROUP BY 1, 2, 3
