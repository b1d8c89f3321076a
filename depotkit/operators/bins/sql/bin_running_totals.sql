WITH days AS (
    SELECT inv_mast_uid, location_id, bin_id, date_created::DATE AS scan_day, count(*) AS scan_count,
           sum(greatest(quantity, 0)) AS qty_in, sum(greatest(-quantity, 0)) AS qty_out,
           sum(if(document_type = 'AJ', quantity, 0)) AS qty_adjusted
    FROM ${located_scans}
    GROUP BY 1, 2, 3, 4
)
SELECT *, sum(qty_in - qty_out) OVER (PARTITION BY inv_mast_uid, location_id, bin_id
                                      ORDER BY scan_day) AS running_net
FROM days
