SELECT customer_id, min(outlet_id) AS outlet_id, line_count, total_net_value
FROM (
    SELECT customer_id, count(*) AS line_count, sum(net_value)::DECIMAL(25, 2) AS total_net_value
    FROM silver_quarantine_customers
    GROUP BY ALL
)
JOIN gold_dim_outlet ON ltrim(upper(customer_id), '0') = nullif(ltrim(upper(outlet_id), '0'), '')
WHERE outlet_id <> 'UNKNOWN'
GROUP BY ALL
HAVING count(*) = 1
