WITH used AS (
    SELECT bank_account, check_no, count(*) AS checks, list(payment_no ORDER BY payment_no) AS numbers,
           lead(check_no) OVER (PARTITION BY bank_account ORDER BY check_no) AS next_no
    FROM payments WHERE payment_type = 'C' AND bank_account IS NOT NULL GROUP BY 1, 2
)
SELECT bank_account, 'gap' AS finding, check_no + 1 AS first_check_no, next_no - 1 AS last_check_no,
       next_no - check_no - 1 AS check_count, []::BIGINT[] AS payment_nos
FROM used WHERE next_no > check_no + 1
UNION ALL
SELECT bank_account, if(check_no IS NULL, 'unnumbered', 'reused'), check_no, check_no, checks, numbers
FROM used WHERE check_no IS NULL OR checks > 1
