WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS gram_count
    FROM (SELECT DISTINCT customer_id,
                 unnest([name_key[i:i + 2] FOR i IN range(1, length(name_key) - 1)]) AS gram
          FROM ${customer_accounts})
)
SELECT a.customer_id, b.customer_id AS other_id,
       count(*) / (a.gram_count + b.gram_count - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.gram_count, b.gram_count
HAVING 10 * count(*) >= 7 * (a.gram_count + b.gram_count - count(*))
