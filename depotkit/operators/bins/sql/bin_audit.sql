SELECT inv_mast_uid, document_no, line_no,
       row_number() OVER (PARTITION BY inv_mast_uid
                          ORDER BY min(date_created) NULLS LAST, document_no, line_no) AS move_no,
       min(location_id) AS location_id, min(date_created) AS moved_at,
       max(date_created) AS finished_at,
       list_sort(list_distinct(list(if(quantity < 0, bin_id, NULL)))) AS from_bins,
       list_sort(list_distinct(list(if(quantity > 0, bin_id, NULL)))) AS to_bins,
       sum(greatest(-quantity, 0)) AS qty_out, sum(greatest(quantity, 0)) AS qty_in,
       CASE WHEN max(quantity) < 0 THEN 'no_incoming' WHEN min(quantity) > 0 THEN 'no_outgoing'
            WHEN sum(quantity) <> 0 THEN 'mismatch' ELSE 'paired' END AS status
FROM ${move_legs}
GROUP BY 1, 2, 3
