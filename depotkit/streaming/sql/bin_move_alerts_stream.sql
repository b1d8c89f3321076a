WITH legs AS (SELECT * FROM ${move_legs} WHERE date_created IS NOT NULL),
taken AS (
    SELECT inv_mast_uid, document_no, line_no, min(date_created) AS taken_at, sum(-quantity) AS qty_out
    FROM legs WHERE quantity < 0 GROUP BY 1, 2, 3
)
SELECT taken.*, min(date_created) FILTER (quantity > 0 AND date_created > taken_at) AS put_away_at
FROM taken JOIN legs USING (inv_mast_uid, document_no, line_no)
GROUP BY 1, 2, 3, 4, 5
HAVING NOT bool_or(quantity > 0 AND date_created BETWEEN taken_at AND taken_at + INTERVAL 60 MINUTE)
