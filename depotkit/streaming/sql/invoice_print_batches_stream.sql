WITH prints AS (
    SELECT DISTINCT change_id, changed_by, changed_at FROM invoice_changes
    WHERE printed_date = changed_at AND changed_by IS NOT NULL
), starts AS (
    SELECT changed_by, changed_at FROM prints
    QUALIFY (changed_at - lag(changed_at) OVER (PARTITION BY changed_by ORDER BY changed_at)
             <= INTERVAL 5 MINUTE) IS NOT TRUE
)
SELECT p.changed_by AS printed_by, s.changed_at AS first_printed, max(p.changed_at) AS last_printed,
       count(*) AS print_count
FROM prints p
ASOF JOIN starts s ON s.changed_by = p.changed_by AND p.changed_at >= s.changed_at
GROUP BY 1, 2
