WITH results (job_name, result_count) AS (
    SELECT 'future_cost_update', count(*) FROM ${future_cost_update} WHERE was_applied
    UNION ALL
    SELECT 'cancel_expired_quotes', count(*) FROM ${cancel_expired_quotes} WHERE was_cancelled
    UNION ALL
    SELECT 'supersession_run', count(*) FROM ${supersession_run}
    UNION ALL
    SELECT 'new_customer_report', count(*) FROM ${new_customer_report}
    UNION ALL
    SELECT 'open_order_digests', count(*) FROM address
    WHERE address_type = 'C' AND trim(email, ' ') <> ''
      AND address_id IN (SELECT customer_id FROM ${customer_open_orders})
)
SELECT job_name, TIMESTAMP '2024-07-01' AS run_at, 'done' AS status, result_count FROM results
