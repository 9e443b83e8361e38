SELECT
    reason, count(*) AS row_count, count(DISTINCT customer_id) AS unique_customers,
    sum(net_value)::DECIMAL(25, 2) AS total_net_value
FROM silver_quarantine_customers
GROUP BY ALL
