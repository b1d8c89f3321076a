WITH history AS (
    SELECT *, event_type = 'OR'
              AND NOT bool_or(event_type = 'RM') OVER (PARTITION BY serial_number, document_no) AS kept
    FROM ${serial_history}
)
SELECT serial_number, count(DISTINCT document_no) FILTER (event_type = 'OR') AS orders_sold,
       count(DISTINCT document_no) FILTER (event_type = 'RM') AS orders_returned,
       count(DISTINCT inv_mast_uid) AS item_count,
       count(DISTINCT document_no) FILTER (kept) > 1 AS sold_twice, item_count > 1 AS several_items,
       (max(event_at) FILTER (event_type = 'TS') > min(event_at) FILTER (kept)) IS TRUE
           AS moved_after_sale,
       max(event_at) AS last_event_at
FROM history
GROUP BY 1
HAVING sold_twice OR several_items OR moved_after_sale
