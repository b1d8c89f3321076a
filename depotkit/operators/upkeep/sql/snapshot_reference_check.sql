WITH targets AS (
    SELECT 'item' AS target, inv_mast_uid::VARCHAR AS id FROM inv_mast
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'contact', contact_id FROM ${contact_names}
    UNION ALL SELECT 'order', order_no FROM oe_hdr
    UNION ALL SELECT 'ticket', pick_ticket_no FROM oe_pick_ticket
    UNION ALL SELECT 'invoice', invoice_no FROM invoice_hdr
), referring (reference_name, target, ids) AS (
    SELECT 'inv_loc.inv_mast_uid', 'item', list(inv_mast_uid)::VARCHAR[] FROM inv_loc
    UNION ALL SELECT 'inv_period_usage.inv_mast_uid', 'item', list(inv_mast_uid) FROM inv_period_usage
    UNION ALL SELECT 'document_line_bin.inv_mast_uid', 'item', list(inv_mast_uid) FROM document_line_bin
    UNION ALL SELECT 'inv_mast.substitutes.sub_inv_mast_uid', 'item', list(sub_inv_mast_uid)
              FROM ${substitute_links}
    UNION ALL SELECT 'inv_mast.accessories.accessory_uid', 'item', list(accessory_uid)
              FROM ${accessory_links}
    UNION ALL SELECT 'oe_hdr.order_lines.inv_mast_uid', 'item', list(inv_mast_uid) FROM ${order_lines}
    UNION ALL SELECT 'oe_pick_ticket.ticket_lines.inv_mast_uid', 'item', list(inv_mast_uid)
              FROM ${ticket_lines}
    UNION ALL SELECT 'transfer_hdr.requested_lines.inv_mast_uid', 'item', list(requested_uid)
              FROM ${requested_lines}
    UNION ALL SELECT 'inv_loc.location_id', 'address', list(location_id) FROM inv_loc
    UNION ALL SELECT 'inv_mast.suppliers.supplier_id', 'address', list(supplier_id)
              FROM ${supplier_offers}
    UNION ALL SELECT 'oe_hdr.customer_id', 'address', list(customer_id) FROM oe_hdr
    UNION ALL SELECT 'oe_pick_ticket.location_id', 'address', list(location_id) FROM oe_pick_ticket
    UNION ALL SELECT 'transfer_hdr.from_location_id', 'address', list(from_location_id) FROM transfer_hdr
    UNION ALL SELECT 'transfer_hdr.to_location_id', 'address', list(to_location_id) FROM transfer_hdr
    UNION ALL SELECT 'invoice_hdr.customer_id', 'address', list(customer_id) FROM invoice_hdr
    UNION ALL SELECT 'payments.address_id', 'address', list(address_id) FROM payments
    UNION ALL SELECT 'oe_hdr.contact_id', 'contact', list(contact_id) FROM oe_hdr
    UNION ALL SELECT 'delivery.driver_id', 'contact', list(driver_id) FROM delivery
    UNION ALL SELECT 'oe_pick_ticket.order_no', 'order', list(order_no) FROM oe_pick_ticket
    UNION ALL SELECT 'invoice_hdr.order_no', 'order', list(order_no) FROM invoice_hdr
    UNION ALL SELECT 'delivery.stops.pick_ticket_nos', 'ticket', list(pick_ticket_no)
              FROM ${listed_tickets}
    UNION ALL SELECT 'invoice_changes.invoice_no', 'invoice', list(invoice_no) FROM invoice_changes
    UNION ALL SELECT 'payments.applications.invoice_no', 'invoice', list(invoice_no)
              FROM (SELECT unnest(applications, max_depth := 2) FROM payments)
), dangling AS (
    SELECT reference_name, count(id) AS total, count(DISTINCT id) AS different
    FROM (SELECT reference_name, target, unnest(ids) AS id FROM referring)
    ANTI JOIN targets USING (target, id)
    GROUP BY 1
)
SELECT reference_name, coalesce(len(ids), 0) AS value_count,
       coalesce(len(ids) - list_count(ids), 0) AS null_count, coalesce(total, 0) AS dangling_count,
       coalesce(different, 0) AS dangling_keys
FROM referring LEFT JOIN dangling USING (reference_name)
