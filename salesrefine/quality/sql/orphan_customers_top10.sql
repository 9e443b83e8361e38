SELECT
    (row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS FIRST))::INTEGER AS position, customer_id,
    count(*) AS billing_row_count, sum(net_value)::DECIMAL(25, 2) AS total_net_value,
    (sum(count(*)) OVER ())::BIGINT AS total_orphaned_rows, count(customer_id) OVER () AS unique_orphaned_customers
FROM silver_quarantine_customers
GROUP BY customer_id
QUALIFY position <= 10
