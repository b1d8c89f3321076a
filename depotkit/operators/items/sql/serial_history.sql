WITH mentions AS (
    SELECT serial_number, document_type AS event_type, s.order_date AS event_at,
           order_no AS document_no, line_no, inv_mast_uid, s.customer_id,
           NULL::BIGINT AS transfer_no, NULL::BIGINT AS location_id
    FROM (SELECT order_no, order_date, customer_id, unnest(serials, max_depth := 2) FROM oe_hdr) s
    LEFT JOIN ${order_lines} USING (order_no, line_no)
    WHERE document_type IN ('OR', 'RM')
    UNION ALL
    SELECT serial_number, 'TS', ship_date, transfer_shipment_no, ts_line_no, inv_mast_uid, NULL,
           transfer_no, from_location_id
    FROM ${pallet_lines}
    UNION ALL
    SELECT serial_number, 'TR', shipment_recpt_date, transfer_shipment_no, ts_line_no, inv_mast_uid,
           NULL, transfer_no, to_location_id
    FROM ${pallet_lines} WHERE shipment_recpt_date IS NOT NULL
)
SELECT serial_number,
       row_number() OVER (PARTITION BY serial_number
                          ORDER BY event_at, event_type, document_no, line_no) AS event_no,
       * EXCLUDE (serial_number)
FROM (SELECT DISTINCT * REPLACE (upper(trim(serial_number, ' ')) AS serial_number) FROM mentions)
WHERE serial_number <> ''
