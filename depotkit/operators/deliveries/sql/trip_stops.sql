-- One row per stop of a delivery.
SELECT delivery_uid, delivery_no, unnest(stops, max_depth := 2) FROM delivery
