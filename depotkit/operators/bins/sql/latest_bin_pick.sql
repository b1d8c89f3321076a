-- The quotient is rounded in whole billionths, because DuckDB divides decimals as floats.
WITH scans AS (
    SELECT document_no, line_no, date_created,
           (rf_qty_picked * 1000000000)::HUGEINT * 1000000000 AS dividend,
           nullif((unit_size * 1000000000)::HUGEINT, 0) AS divisor
    FROM document_line_bin
    WHERE document_type = 'PT' AND document_no IS NOT NULL AND line_no IS NOT NULL
)
SELECT DISTINCT ON (document_no, line_no)
       document_no AS pick_ticket_no, line_no AS line_number, date_created AS picked_at,
       ((sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor))))
        ::DECIMAL(28, 0) * 0.000000001)::DECIMAL(19, 9) AS qty_picked
FROM scans
ORDER BY picked_at DESC NULLS LAST, qty_picked DESC NULLS LAST
