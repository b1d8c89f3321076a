WITH loads AS (
    SELECT s.delivery_uid, s.delivery_no, s.stop_uid,
           row_number() OVER (PARTITION BY s.delivery_uid
                              ORDER BY s.delivery_order NULLS LAST, s.stop_uid) AS stop_position,
           count(l.line_number) AS line_count,
           count(l.line_number) FILTER (coalesce(weight, 0) = 0) AS unweighed_lines,
           coalesce(sum(ship_quantity * weight), 0)::DECIMAL(19, 9) AS stop_weight
    FROM ${trip_stops} s
    LEFT JOIN ${delivery_lines} l USING (stop_uid)
    GROUP BY s.delivery_uid, s.delivery_no, s.stop_uid, s.delivery_order
)
SELECT *,
       (sum(stop_weight) OVER (PARTITION BY delivery_uid ORDER BY stop_position DESC))::DECIMAL(19, 9)
           AS weight_on_arrival,
       (weight_on_arrival - stop_weight)::DECIMAL(19, 9) AS weight_on_departure
FROM loads
