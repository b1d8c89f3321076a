WITH accounts AS ${customer_accounts},
found AS (
    SELECT a.customer_id, b.customer_id AS earlier_id, 'phone' AS way
    FROM accounts a JOIN accounts b USING (phone_key) WHERE b.age_rank < a.age_rank
    UNION ALL
    SELECT a.customer_id, b.customer_id, 'name'
    FROM accounts a JOIN accounts b USING (postal_key)
    WHERE b.age_rank < a.age_rank
      -- DuckDB counts edits in bytes, so each pair's non-ASCII letters become capitals first.
      AND levenshtein(
          translate(a.name_key, regexp_replace(a.name_key || b.name_key, '[0-9a-z]', '', 'g'),
                    repeat('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 20)),
          translate(b.name_key, regexp_replace(a.name_key || b.name_key, '[0-9a-z]', '', 'g'),
                    repeat('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 20))) <= 2
)
SELECT customer_id, earlier_id, bool_or(way = 'phone') AS same_phone,
       bool_or(way = 'name') AS similar_name
FROM found
GROUP BY 1, 2
