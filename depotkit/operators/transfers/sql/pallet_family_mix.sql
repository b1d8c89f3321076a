WITH families AS (
    SELECT from_location_id, to_location_id, pallet_hdr_uid, product_family,
           count(inv_mast_uid) AS part,
           sum(count(*)) OVER (PARTITION BY from_location_id, to_location_id, pallet_hdr_uid) AS whole
    FROM ${transfer_lines}
    WHERE pallet_hdr_uid IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT from_location_id, to_location_id, pallet_hdr_uid,
       string_agg(concat(product_family, ':', (200 * part + whole) // (2 * whole), '%'), '; '
                  ORDER BY product_family NULLS FIRST) AS family_mix
FROM families
GROUP BY 1, 2, 3
