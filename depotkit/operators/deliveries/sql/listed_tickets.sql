-- One row per stop and ticket number listed there.
SELECT * EXCLUDE (pick_ticket_nos), unnest(pick_ticket_nos) AS pick_ticket_no FROM ${trip_stops}
