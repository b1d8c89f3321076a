-- One row per pick ticket line.
SELECT * EXCLUDE (ticket_lines), unnest(ticket_lines, max_depth := 2) FROM oe_pick_ticket
