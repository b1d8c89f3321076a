WITH prints AS (
    SELECT invoice_no, first(changed_by ORDER BY change_id) AS first_user,
           first(changed_at ORDER BY change_id) AS first_time,
           first(changed_by ORDER BY change_id) FILTER (changed_by IS NOT NULL) AS printer
    FROM invoice_changes WHERE printed_date IS NOT NULL GROUP BY 1
), recorded AS (SELECT invoice_no, unnest(audit_row) FROM invoice_hdr WHERE audit_row IS NOT NULL)
SELECT recorded.* REPLACE (coalesce(printed_by, printer) AS printed_by)
FROM recorded LEFT JOIN prints USING (invoice_no)
UNION ALL
SELECT invoice_no, printer, first_user, first_time, first_user, first_time
FROM prints ANTI JOIN recorded USING (invoice_no)
