SELECT pair.customer_id, own.date_created, count(*) AS match_count,
       arg_min(earlier_id, earlier.age_rank) AS first_match_id
FROM ${duplicate_customers} pair
JOIN address own ON own.address_id = pair.customer_id
JOIN ${customer_accounts} earlier ON earlier.customer_id = pair.earlier_id
GROUP BY 1, 2
