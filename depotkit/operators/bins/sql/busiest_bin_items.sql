SELECT location_id, inv_mast_uid, count(*) AS scans_estimate,
       (sum(count(*)) OVER (PARTITION BY location_id))::BIGINT AS location_scans
FROM document_line_bin
WHERE location_id IS NOT NULL AND inv_mast_uid IS NOT NULL
GROUP BY 1, 2
QUALIFY scans_estimate >= 0.005 * location_scans
