WITH RECURSIVE scans AS ${located_scans},
shortages AS (
    SELECT DISTINCT ON (inv_mast_uid, location_id)
           inv_mast_uid, location_id, bin_id AS short_bin, date_created AS short_at
    FROM scans WHERE document_type = 'AJ' AND quantity < 0
    ORDER BY date_created DESC, bin_id
), hops AS (
    SELECT s.*, o.bin_id AS from_bin, o.date_created AS left_at, i.bin_id, i.date_created AS came_at
    FROM scans o
    JOIN scans i USING (inv_mast_uid, location_id, document_type, document_no, line_no)
    JOIN shortages s USING (inv_mast_uid, location_id)
    WHERE o.document_type = 'MV' AND o.quantity < 0 AND i.quantity > 0
      AND i.date_created BETWEEN o.date_created AND s.short_at
      AND NOT EXISTS (
          SELECT 1 FROM scans c
          WHERE c.document_type = 'AJ' AND c.inv_mast_uid = s.inv_mast_uid
            AND c.location_id = s.location_id AND c.bin_id = s.short_bin
            AND c.date_created >= o.date_created AND c.date_created < s.short_at)
), routes AS (
    SELECT * FROM hops WHERE from_bin = short_bin
    UNION
    SELECT h.* FROM routes r JOIN hops h USING (inv_mast_uid, location_id)
    WHERE h.from_bin = r.bin_id AND h.left_at >= r.came_at
)
SELECT inv_mast_uid, location_id, bin_id, short_bin, short_at, min(came_at) AS reached_at
FROM routes
WHERE bin_id <> short_bin
GROUP BY 1, 2, 3, 4, 5
