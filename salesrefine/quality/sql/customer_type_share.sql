SELECT
    * EXCLUDE (all_rows),
    ((20000 * billing_rows + all_rows) // (2 * all_rows) * 0.01)::DECIMAL(5, 2) AS pct_of_total_rows
FROM (
    SELECT
        if(customer_id = 'UNKNOWN', 'UNKNOWN (Unresolved)', 'Known Outlets') AS customer_type,
        count(DISTINCT customer_id) AS unique_customers, count(*) AS billing_rows,
        sum(net_value)::DECIMAL(25, 2) AS total_net_value, (sum(count(*)) OVER ())::BIGINT AS all_rows
    FROM silver_resolve_unknown
    GROUP BY customer_type
)
